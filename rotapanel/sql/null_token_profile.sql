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
tokens AS (
  SELECT wave, role, column_code, count(*) FILTER (WHERE value IN (SELECT t FROM tok)) AS n_null FROM cells GROUP BY ALL
),
per_file AS (
  SELECT wave, 'fk' AS role, count(*) AS n FROM person_roster GROUP BY wave
  UNION ALL SELECT wave, 'f', count(*) FROM person_survey GROUP BY wave
  UNION ALL SELECT wave, 'h', count(*) FROM household_survey GROUP BY wave
  UNION ALL SELECT wave, 'hk', count(*) FROM household_roster GROUP BY wave
)
SELECT l.wave, l.role, l.column_code, CAST(coalesce(p.n, 0) AS BIGINT) AS n_rows, CAST(coalesce(t.n_null, 0) AS BIGINT) AS n_null
FROM (SELECT DISTINCT wave, role, column_code FROM file_layouts) l
LEFT JOIN per_file p ON p.wave = l.wave AND p.role = l.role
LEFT JOIN tokens t ON t.wave = l.wave AND t.role = l.role AND t.column_code = l.column_code
