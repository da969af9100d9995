{panel}
SELECT wave,
       CAST(nullif(count(DISTINCT individual_id) FILTER (WHERE max_panel_length = 2), 0) AS BIGINT) AS len_2,
       CAST(nullif(count(DISTINCT individual_id) FILTER (WHERE max_panel_length = 3), 0) AS BIGINT) AS len_3,
       CAST(nullif(count(DISTINCT individual_id) FILTER (WHERE max_panel_length = 4), 0) AS BIGINT) AS len_4,
       CAST(count(DISTINCT individual_id) AS BIGINT) AS total
FROM panel
WHERE max_panel_length IS NOT NULL AND individual_id IS NOT NULL
GROUP BY wave
