{panel}
, snap AS (SELECT * FROM panel p WHERE survey_year = (SELECT max(survey_year) FROM panel q WHERE q.wave = p.wave)),
metrics AS (
  SELECT w.wave,
         (SELECT avg(CASE WHEN sex IS NULL THEN NULL WHEN sex = 2 THEN 1.0 ELSE 0.0 END) * 100 FROM snap s WHERE s.wave = w.wave) AS pct_female,
         (SELECT avg(CASE WHEN s.wave = '06070809' THEN NULL ELSE age END) FROM snap s WHERE s.wave = w.wave) AS mean_age,
         (SELECT avg(CASE WHEN urban_rural IS NULL THEN NULL WHEN urban_rural = 1 THEN 1.0 ELSE 0.0 END) * 100 FROM snap s WHERE s.wave = w.wave) AS pct_urban
  FROM (SELECT DISTINCT wave FROM panel) w
),
long AS (
  SELECT wave, 'pct_female' AS metric, pct_female AS value, 2.0 AS lim FROM metrics
  UNION ALL SELECT wave, 'mean_age', mean_age, 1.0 FROM metrics
  UNION ALL SELECT wave, 'pct_urban', pct_urban, 3.0 FROM metrics
),
paired AS (
  SELECT metric, lim, lag(wave) OVER w AS from_wave, wave AS to_wave, lag(value) OVER w AS before, value AS after
  FROM long WINDOW w AS (PARTITION BY metric ORDER BY wave)
)
SELECT metric, from_wave, to_wave, after - before AS delta, abs(after - before) > lim AS flagged
FROM paired WHERE before IS NOT NULL AND after IS NOT NULL
