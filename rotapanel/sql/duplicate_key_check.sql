{panel}
, k AS (
  SELECT wave, max_panel_length, survey_year, individual_id, count(*) AS n FROM panel
  GROUP BY wave, max_panel_length, survey_year, individual_id HAVING count(*) > 1
)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS dup_rows, CAST(count(*) AS BIGINT) AS dup_keys,
       CAST(count(DISTINCT individual_id) AS BIGINT) AS dup_ids
FROM k
