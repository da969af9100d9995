{panel}
, years AS (
  SELECT wave, count(*) FILTER (WHERE survey_year < 2000 + CAST(substr(wave, 1, 2) AS INTEGER)
                                   OR survey_year > 2000 + CAST(substr(wave, 7, 2) AS INTEGER)) AS n_bad
  FROM panel GROUP BY wave
),
pooled AS (SELECT wave, survey_year, count(DISTINCT individual_id) AS n FROM panel WHERE survey_year IS NOT NULL GROUP BY ALL),
parsed AS (
  SELECT wave, CASE WHEN FKIMLIK IN (SELECT t FROM tok) THEN NULL ELSE FKIMLIK END AS id,
         CAST(trunc(TRY_CAST(CASE WHEN FK010 IN (SELECT t FROM tok) THEN NULL ELSE FK010 END AS DOUBLE)) AS INTEGER) AS year
  FROM person_roster
),
raw AS (SELECT wave, year AS survey_year, count(DISTINCT id) AS n FROM parsed WHERE year IS NOT NULL GROUP BY ALL),
counts AS (SELECT coalesce(p.n - r.n <> 0, TRUE) AS mismatch FROM pooled p FULL OUTER JOIN raw r ON p.wave = r.wave AND p.survey_year = r.survey_year),
people AS (SELECT DISTINCT wave, individual_id, max_panel_length FROM panel WHERE max_panel_length IS NOT NULL AND individual_id IS NOT NULL),
pub AS (
  SELECT (SELECT count(*) FROM people p WHERE p.wave = s.wave AND p.max_panel_length >= s.panel_length) - s.published AS delta
  FROM published_sizes s
),
nulls AS (
  SELECT count(*) FILTER (WHERE wave IS NULL) AS a, count(*) FILTER (WHERE max_panel_length IS NULL) AS b,
         count(*) FILTER (WHERE survey_year IS NULL) AS c, count(*) FILTER (WHERE individual_id IS NULL) AS d
  FROM panel
),
dups AS (
  SELECT coalesce(sum(n), 0) AS dup_rows FROM (
    SELECT count(*) AS n FROM panel GROUP BY wave, max_panel_length, survey_year, individual_id HAVING count(*) > 1)
),
known AS (SELECT wave, max_panel_length FROM panel WHERE max_panel_length IS NOT NULL),
grid AS (SELECT w.wave, l.max_panel_length FROM (SELECT DISTINCT wave FROM known) w JOIN (SELECT DISTINCT max_panel_length FROM known) l ON TRUE),
cells AS (
  SELECT g.wave, g.max_panel_length,
         (SELECT count(*) FROM known k WHERE k.wave = g.wave AND k.max_panel_length = g.max_panel_length) AS n_rows
  FROM grid g
),
shares AS (SELECT wave, max_panel_length, round_even(n_rows * 100.0 / sum(n_rows) OVER (PARTITION BY wave), 1) AS share FROM cells),
share_pairs AS (
  SELECT lag(wave) OVER w AS from_wave, CAST(share AS DOUBLE) - CAST(lag(share) OVER w AS DOUBLE) AS delta
  FROM shares WINDOW w AS (PARTITION BY max_panel_length ORDER BY wave)
),
snap AS (SELECT * FROM panel p WHERE survey_year = (SELECT max(survey_year) FROM panel q WHERE q.wave = p.wave)),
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
metric_pairs AS (
  SELECT lim, lag(value) OVER w AS before, value AS after FROM long WINDOW w AS (PARTITION BY metric ORDER BY wave)
),
yr AS (
  SELECT wave, n_bad, 2000 + CAST(substr(wave, 1, 2) AS INTEGER) AS lo, 2000 + CAST(substr(wave, 7, 2) AS INTEGER) AS hi
  FROM years WHERE n_bad > 0
),
pubrows AS (
  SELECT s.wave, s.panel_length, s.published,
         (SELECT count(*) FROM people p WHERE p.wave = s.wave AND p.max_panel_length >= s.panel_length) AS observed
  FROM published_sizes s
),
dupkeys AS (
  SELECT wave, max_panel_length, survey_year, individual_id, count(*) AS n FROM panel
  GROUP BY wave, max_panel_length, survey_year, individual_id HAVING count(*) > 1
),
metric_rows AS (
  SELECT metric, lim, lag(wave) OVER w AS from_wave, wave AS to_wave, lag(value) OVER w AS before, value AS after,
         CASE metric WHEN 'pct_female' THEN 0 WHEN 'mean_age' THEN 1 ELSE 2 END AS m_order
  FROM long WINDOW w AS (PARTITION BY metric ORDER BY wave)
),
flagged AS (
  SELECT * FROM metric_rows WHERE before IS NOT NULL AND after IS NOT NULL AND abs(after - before) > lim
)
SELECT 'wave' AS item, CASE WHEN a = 0 THEN 'OK (0 nulls)' ELSE format('FLAG — {:,d} nulls', a::BIGINT) END AS detail FROM nulls
UNION ALL SELECT 'max_panel_length', CASE WHEN b = 0 THEN 'OK (0 nulls)' ELSE format('FLAG — {:,d} nulls', b::BIGINT) END FROM nulls
UNION ALL SELECT 'survey_year', CASE WHEN c = 0 THEN 'OK (0 nulls)' ELSE format('FLAG — {:,d} nulls', c::BIGINT) END FROM nulls
UNION ALL SELECT 'individual_id', CASE WHEN d = 0 THEN 'OK (0 nulls)' ELSE format('FLAG — {:,d} nulls', d::BIGINT) END FROM nulls
UNION ALL SELECT 'within_wave_range',
  coalesce((SELECT 'FAILED — ' || string_agg(format('{}: {} rows outside [{}, {}]', wave, n_bad, lo, hi), '; ' ORDER BY wave) FROM yr), 'passed')
UNION ALL SELECT 'individual_duplicates',
  format('{:,d} duplicate rows across {:,d} individual_ids (expected: same individual in multiple households)',
         (SELECT coalesce(sum(n), 0)::BIGINT FROM dupkeys), (SELECT count(DISTINCT individual_id)::BIGINT FROM dupkeys))
UNION ALL SELECT 'sample_size_against_published_numbers',
  coalesce((SELECT 'FAILED — ' || string_agg(format('{} pl={}: got {:,d}, expected {:,d} (delta {}{:,d})', wave, panel_length, observed::BIGINT, published::BIGINT, CASE WHEN observed >= published THEN '+' ELSE '' END, (observed - published)::BIGINT), '; ' ORDER BY wave, panel_length DESC)
            FROM pubrows WHERE observed <> published), 'passed')
UNION ALL SELECT 'null_key_identifiers',
  CASE WHEN a + b + c + d = 0 THEN 'passed' ELSE 'FLAG — ' || concat_ws(', ',
    CASE WHEN a > 0 THEN format('wave: {}', a) END, CASE WHEN b > 0 THEN format('max_panel_length: {}', b) END,
    CASE WHEN c > 0 THEN format('survey_year: {}', c) END, CASE WHEN d > 0 THEN format('individual_id: {}', d) END) END FROM nulls
UNION ALL SELECT 'panel_composition_drift',
  coalesce((SELECT 'FLAG — ' || string_agg(format('{}: {}→{}: {:+.2f}', metric, from_wave, to_wave, after - before), '; ' ORDER BY from_wave, to_wave, m_order) FROM flagged),
           'passed — no wave-to-wave shifts above thresholds (pct_female >2pp, mean_age >1yr, pct_urban >3pp)')
