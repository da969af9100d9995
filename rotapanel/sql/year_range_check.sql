{panel}
SELECT wave, 2000 + CAST(substr(wave, 1, 2) AS INTEGER) AS first_year, 2000 + CAST(substr(wave, 7, 2) AS INTEGER) AS last_year,
       CAST(count(*) FILTER (WHERE survey_year < 2000 + CAST(substr(wave, 1, 2) AS INTEGER)
                              OR survey_year > 2000 + CAST(substr(wave, 7, 2) AS INTEGER)) AS BIGINT) AS n_bad
FROM panel
GROUP BY wave
HAVING n_bad > 0
