{panel}
, snap AS (SELECT * FROM panel p WHERE survey_year = (SELECT max(survey_year) FROM panel q WHERE q.wave = p.wave))
SELECT wave,
       avg(CASE WHEN sex IS NULL THEN NULL WHEN sex = 2 THEN 1.0 ELSE 0.0 END) * 100 AS pct_female,
       avg(CASE WHEN wave = '06070809' THEN NULL ELSE age END) AS mean_age,
       avg(CASE WHEN urban_rural IS NULL THEN NULL WHEN urban_rural = 1 THEN 1.0 ELSE 0.0 END) * 100 AS pct_urban
FROM snap GROUP BY wave
