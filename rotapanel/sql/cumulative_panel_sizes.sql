{panel}
, people AS (
  SELECT DISTINCT wave, individual_id, max_panel_length FROM panel
  WHERE max_panel_length IS NOT NULL AND individual_id IS NOT NULL
)
SELECT p.wave, m.min_length, CAST(count(DISTINCT p.individual_id) FILTER (WHERE p.max_panel_length >= m.min_length) AS BIGINT) AS n
FROM people p JOIN (VALUES (2), (3), (4)) AS m(min_length) ON TRUE
GROUP BY p.wave, m.min_length
