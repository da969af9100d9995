WITH l AS (SELECT DISTINCT wave, role, position, column_code FROM file_layouts),
headers AS (SELECT wave, role, list(column_code ORDER BY position) AS codes FROM l GROUP BY wave, role),
paired AS (
  SELECT role, lag(wave) OVER w AS from_wave, wave AS to_wave, lag(codes) OVER w AS before, codes AS after
  FROM headers WINDOW w AS (PARTITION BY role ORDER BY wave)
)
SELECT role, from_wave, to_wave,
       list_sort(list_filter(list_distinct(after), lambda c: NOT list_contains(before, c))) AS added,
       list_sort(list_filter(list_distinct(before), lambda c: NOT list_contains(after, c))) AS removed,
       list_filter(before, lambda c: list_contains(after, c)) <> list_filter(after, lambda c: list_contains(before, c)) AS reordered
FROM paired WHERE from_wave IS NOT NULL
