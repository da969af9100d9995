WITH w AS (SELECT string_agg(wave, ' | ') AS waves FROM wave_registry)
SELECT * FROM (VALUES ('dataset', 'Pooled rotating household panel'), ('source_org', 'National statistical office'),
                      ('created_at', '2026-01-01T00:00:00Z'), ('git_commit', 'unknown'), ('codebook_ref', '/codebook.xlsx'),
                      ('manifest_sidecar', '/manifest.yaml')) AS t("key", "value")
UNION ALL SELECT 'waves', waves FROM w
