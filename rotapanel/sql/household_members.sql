{panel}
SELECT wave, household_id, survey_year, CAST(count(DISTINCT individual_id) AS BIGINT) AS n_members,
       CAST(count(*) AS BIGINT) AS n_rows, count(individual_id) = 0 AS memberless
FROM panel GROUP BY wave, household_id, survey_year
