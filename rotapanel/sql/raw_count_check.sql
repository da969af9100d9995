{panel}
, pooled AS (
  SELECT wave, CAST(survey_year AS INTEGER) AS survey_year, CAST(count(DISTINCT individual_id) AS BIGINT) AS n_pooled
  FROM panel WHERE survey_year IS NOT NULL GROUP BY ALL
),
parsed AS (
  SELECT wave,
         CASE WHEN FKIMLIK IN (SELECT t FROM tok) THEN NULL ELSE FKIMLIK END AS id,
         CAST(trunc(TRY_CAST(CASE WHEN FK010 IN (SELECT t FROM tok) THEN NULL ELSE FK010 END AS DOUBLE)) AS INTEGER) AS year
  FROM person_roster
),
raw AS (SELECT wave, year AS survey_year, CAST(count(DISTINCT id) AS BIGINT) AS n_raw FROM parsed WHERE year IS NOT NULL GROUP BY ALL)
SELECT coalesce(p.wave, r.wave) AS wave, coalesce(p.survey_year, r.survey_year) AS survey_year, n_pooled, n_raw,
       n_pooled - n_raw AS delta, coalesce(n_pooled - n_raw <> 0, TRUE) AS mismatch
FROM pooled p FULL OUTER JOIN raw r ON p.wave = r.wave AND p.survey_year = r.survey_year
