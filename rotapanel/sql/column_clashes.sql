SELECT wave, column_code, list_sort(list(DISTINCT role)) AS roles
FROM file_layouts
WHERE column_code NOT IN ('FKIMLIK', 'HKIMLIK', 'FB010', 'FK010', 'HB010', 'HK010')
GROUP BY wave, column_code HAVING count(DISTINCT role) >= 2
