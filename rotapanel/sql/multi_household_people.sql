{panel}
SELECT wave, survey_year, individual_id, CAST(count(DISTINCT household_id) AS BIGINT) AS n_households,
       list_sort(list(DISTINCT household_id)) AS households
FROM panel
WHERE individual_id IS NOT NULL AND survey_year IS NOT NULL AND household_id IS NOT NULL
GROUP BY wave, survey_year, individual_id
HAVING count(DISTINCT household_id) >= 2
