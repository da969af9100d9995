{panel}
, cells AS (
  SELECT individual_id, wave, survey_year, 'FK090' AS trait, CAST(sex AS VARCHAR) AS value FROM panel UNION ALL
  SELECT individual_id, wave, survey_year, 'FK080', CAST(FK080 AS VARCHAR) FROM panel UNION ALL
  SELECT individual_id, wave, survey_year, 'FK075', CAST(FK075 AS VARCHAR) FROM panel UNION ALL
  SELECT individual_id, wave, survey_year, 'FK220', replace(FK220, ' ', '') FROM panel UNION ALL
  SELECT individual_id, wave, survey_year, 'FK230', replace(FK230, ' ', '') FROM panel
),
found AS (
  SELECT DISTINCT replace(individual_id, ' ', '') AS individual_id, wave, survey_year, trait, value
  FROM cells WHERE individual_id IS NOT NULL AND value IS NOT NULL
),
counted AS (SELECT individual_id, trait, value, count(*) AS n FROM found GROUP BY individual_id, trait, value)
SELECT individual_id, trait, list(value ORDER BY value) AS seen_values, first(value ORDER BY n DESC, value) AS usual_value
FROM counted GROUP BY individual_id, trait HAVING count(*) > 1
