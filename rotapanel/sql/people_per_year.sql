{panel}
SELECT wave, survey_year, CAST(count(DISTINCT individual_id) AS BIGINT) AS n_people, CAST(count(*) AS BIGINT) AS n_rows
FROM panel WHERE survey_year IS NOT NULL GROUP BY wave, survey_year
