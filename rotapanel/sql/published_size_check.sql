{panel}
, people AS (
  SELECT DISTINCT wave, individual_id, max_panel_length FROM panel
  WHERE max_panel_length IS NOT NULL AND individual_id IS NOT NULL
)
SELECT s.wave, CAST(s.panel_length AS INTEGER) AS panel_length, CAST(s.published AS BIGINT) AS published,
       CAST((SELECT count(*) FROM people p WHERE p.wave = s.wave AND p.max_panel_length >= s.panel_length) AS BIGINT) AS observed,
       CAST((SELECT count(*) FROM people p WHERE p.wave = s.wave AND p.max_panel_length >= s.panel_length) - s.published AS BIGINT) AS delta
FROM published_sizes s
