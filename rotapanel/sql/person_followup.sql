{panel}
SELECT wave, individual_id, min(survey_year) AS first_year, max(survey_year) AS last_year,
       CAST(count(DISTINCT survey_year) AS BIGINT) AS n_years, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT household_id) AS BIGINT) AS n_households, max(max_panel_length) AS max_panel_length
FROM panel WHERE individual_id IS NOT NULL GROUP BY wave, individual_id
