SELECT r.wave, x.role, r.folder || '/' || r.file_prefix || r.wave || '_' || x.role || '.csv' AS path, r.separator,
       2000 + CAST(substr(r.wave, 1, 2) AS INTEGER) AS first_year, 2000 + CAST(substr(r.wave, 7, 2) AS INTEGER) AS last_year
FROM wave_registry r JOIN (VALUES ('f'), ('fk'), ('h'), ('hk')) AS x(role) ON TRUE
