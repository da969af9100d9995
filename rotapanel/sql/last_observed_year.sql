{panel}
, latest AS (SELECT wave, max(survey_year) AS last_year FROM panel GROUP BY wave)
SELECT l.wave, l.last_year,
       CAST(count(p.wave) AS BIGINT) AS n_rows, CAST(count(DISTINCT p.individual_id) AS BIGINT) AS n_people
FROM latest l LEFT JOIN panel p ON p.wave = l.wave AND p.survey_year = l.last_year
GROUP BY l.wave, l.last_year
