{panel}
, k AS (
  SELECT DISTINCT individual_id FROM panel
  GROUP BY wave, max_panel_length, survey_year, individual_id HAVING count(*) > 1
)
SELECT p.individual_id, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT p.wave) AS BIGINT) AS n_waves
FROM panel p JOIN k ON p.individual_id IS NOT DISTINCT FROM k.individual_id
GROUP BY p.individual_id
