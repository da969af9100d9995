{panel}
SELECT wave, individual_id AS FKIMLIK, max(max_panel_length) AS max_panel_length, CAST(count(*) AS BIGINT) AS n_rows
FROM panel WHERE individual_id IS NOT NULL GROUP BY wave, individual_id
