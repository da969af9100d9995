{panel}
, known AS (SELECT wave, max_panel_length FROM panel WHERE max_panel_length IS NOT NULL),
grid AS (SELECT w.wave, l.max_panel_length FROM (SELECT DISTINCT wave FROM known) w JOIN (SELECT DISTINCT max_panel_length FROM known) l ON TRUE),
cells AS (
  SELECT g.wave, g.max_panel_length,
         CAST((SELECT count(*) FROM known k WHERE k.wave = g.wave AND k.max_panel_length = g.max_panel_length) AS BIGINT) AS n_rows
  FROM grid g
),
shares AS (SELECT wave, max_panel_length, round_even(n_rows * 100.0 / sum(n_rows) OVER (PARTITION BY wave), 1) AS share FROM cells),
paired AS (
  SELECT max_panel_length, lag(wave) OVER w AS from_wave, wave AS to_wave, CAST(share AS DOUBLE) - CAST(lag(share) OVER w AS DOUBLE) AS delta
  FROM shares WINDOW w AS (PARTITION BY max_panel_length ORDER BY wave)
)
SELECT max_panel_length, from_wave, to_wave, delta, abs(delta) > 10 AS flagged FROM paired WHERE from_wave IS NOT NULL
