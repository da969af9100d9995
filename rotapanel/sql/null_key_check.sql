{panel}
SELECT 'wave' AS "column", CAST(count(*) FILTER (WHERE wave IS NULL) AS BIGINT) AS n_null FROM panel
UNION ALL SELECT 'max_panel_length', CAST(count(*) FILTER (WHERE max_panel_length IS NULL) AS BIGINT) FROM panel
UNION ALL SELECT 'survey_year', CAST(count(*) FILTER (WHERE survey_year IS NULL) AS BIGINT) FROM panel
UNION ALL SELECT 'individual_id', CAST(count(*) FILTER (WHERE individual_id IS NULL) AS BIGINT) FROM panel
