{panel}
, reasons(reason) AS (VALUES ('survey_without_roster'), ('roster_without_household'), ('household_unattached')),
waves AS (
  SELECT wave FROM person_survey UNION SELECT wave FROM person_roster
  UNION SELECT wave FROM household_survey UNION SELECT wave FROM household_roster
),
lost AS (
  SELECT wave, 'survey_without_roster' AS reason, count(*) AS n FROM f
  WHERE NOT EXISTS (SELECT 1 FROM fk WHERE fk.wave = f.wave AND fk.FKIMLIK IS NOT DISTINCT FROM f.FKIMLIK
                    AND fk.HKIMLIK IS NOT DISTINCT FROM f.HKIMLIK AND fk.FB010 IS NOT DISTINCT FROM f.FB010)
  GROUP BY wave
  UNION ALL
  SELECT wave, 'roster_without_household', count(*) FROM fk
  WHERE NOT EXISTS (SELECT 1 FROM hk WHERE hk.wave = fk.wave AND hk.HKIMLIK IS NOT DISTINCT FROM fk.HKIMLIK
                    AND hk.FB010 IS NOT DISTINCT FROM fk.FB010)
  GROUP BY wave
  UNION ALL
  SELECT wave, 'household_unattached', count(*) FROM h
  WHERE NOT EXISTS (SELECT 1 FROM fk WHERE fk.wave = h.wave AND fk.HKIMLIK IS NOT DISTINCT FROM h.HKIMLIK
                    AND fk.FB010 IS NOT DISTINCT FROM h.FB010)
  GROUP BY wave
)
SELECT w.wave, r.reason, CAST(coalesce(l.n, 0) AS BIGINT) AS n_rows
FROM waves w JOIN reasons r ON TRUE LEFT JOIN lost l ON l.wave = w.wave AND l.reason = r.reason
