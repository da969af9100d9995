WITH tok(t) AS (
  VALUES ('.'), (''), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'), ('-nan'),
         ('1.#IND'), ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'), ('None'), ('n/a'), ('nan'), ('null')
),
cells AS (
  SELECT 'fk' AS role, wave, column_code, value FROM (UNPIVOT person_roster ON COLUMNS(* EXCLUDE (wave)) INTO NAME column_code VALUE value)
  UNION ALL
  SELECT 'f', wave, column_code, value FROM (UNPIVOT person_survey ON COLUMNS(* EXCLUDE (wave)) INTO NAME column_code VALUE value)
  UNION ALL
  SELECT 'h', wave, column_code, value FROM (UNPIVOT household_survey ON COLUMNS(* EXCLUDE (wave)) INTO NAME column_code VALUE value)
  UNION ALL
  SELECT 'hk', wave, column_code, value FROM (UNPIVOT household_roster ON COLUMNS(* EXCLUDE (wave)) INTO NAME column_code VALUE value)
),
typed AS (
  SELECT *, CASE
    WHEN column_code IN ('FB010', 'FK010', 'HB010', 'HK010', 'FK080', 'FK190', 'HH030', 'HH070') THEN 'smallint'
    WHEN column_code = 'FK250' THEN 'float'
    WHEN column_code LIKE 'FK060%' OR column_code LIKE 'FG%' OR column_code LIKE 'HG%' OR column_code IN ('FI250', 'HH040') THEN 'double'
    WHEN column_code IN ('FKIMLIK', 'HKIMLIK', 'FK220', 'FK230', 'FK240') THEN 'string'
    ELSE 'tinyint' END AS dtype
  FROM cells
)
SELECT wave, role, column_code, value, CAST(count(*) AS BIGINT) AS n
FROM typed
WHERE dtype <> 'string' AND value NOT IN (SELECT t FROM tok) AND NOT CASE dtype
  WHEN 'tinyint' THEN regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS TINYINT) IS NOT NULL
  WHEN 'smallint' THEN regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS SMALLINT) IS NOT NULL
  ELSE regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') END
GROUP BY wave, role, column_code, value
