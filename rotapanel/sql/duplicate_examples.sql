{panel}
, k AS (
  SELECT wave, max_panel_length, survey_year, individual_id FROM panel
  WHERE individual_id IS NOT NULL
  GROUP BY wave, max_panel_length, survey_year, individual_id HAVING count(*) > 1
),
picked AS (
  SELECT individual_id FROM (SELECT DISTINCT individual_id FROM k) ORDER BY md5('42:' || individual_id) LIMIT 30
),
ranked AS (
  SELECT k.*, row_number() OVER (PARTITION BY k.individual_id
                                 ORDER BY wave ASC NULLS LAST, max_panel_length ASC NULLS LAST, survey_year ASC NULLS LAST) AS r
  FROM k JOIN picked USING (individual_id)
)
SELECT wave, max_panel_length, survey_year, individual_id FROM ranked WHERE r = 1
