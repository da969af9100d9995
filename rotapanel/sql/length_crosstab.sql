{panel}
, known AS (SELECT wave, max_panel_length FROM panel WHERE max_panel_length IS NOT NULL),
grid AS (SELECT w.wave, l.max_panel_length FROM (SELECT DISTINCT wave FROM known) w JOIN (SELECT DISTINCT max_panel_length FROM known) l ON TRUE)
SELECT g.wave, g.max_panel_length,
       CAST((SELECT count(*) FROM known k WHERE k.wave = g.wave AND k.max_panel_length = g.max_panel_length) AS BIGINT) AS n_rows
FROM grid g
