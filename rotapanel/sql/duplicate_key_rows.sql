{panel}
SELECT wave, max_panel_length, survey_year, individual_id, CAST(count(*) AS BIGINT) AS n,
       CAST(count(DISTINCT household_id) + max(CASE WHEN household_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_households
FROM panel
GROUP BY wave, max_panel_length, survey_year, individual_id
HAVING count(*) > 1
