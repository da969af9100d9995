-- The pooled panel's check columns, rebuilt from the raw tables in plain SQL:
-- null tokens to NULL, typed keys and measures, the join chain per wave with
-- null-safe keys, the panel length as a window maximum, and the duplicate flag.
WITH tok(t) AS (
  VALUES ('.'), (''), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'), ('-nan'),
         ('1.#IND'), ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'), ('None'), ('n/a'), ('nan'), ('null')
),
fk AS (
  SELECT wave,
         CASE WHEN FKIMLIK IN (SELECT t FROM tok) THEN NULL ELSE FKIMLIK END AS FKIMLIK,
         CASE WHEN HKIMLIK IN (SELECT t FROM tok) THEN NULL ELSE HKIMLIK END AS HKIMLIK,
         CAST(CASE WHEN FK010 IN (SELECT t FROM tok) THEN NULL ELSE FK010 END AS SMALLINT) AS FB010,
         CAST(CASE WHEN FK060_2 IN (SELECT t FROM tok) THEN NULL ELSE FK060_2 END AS DOUBLE) AS FK060_2,
         CAST(CASE WHEN FK060_3 IN (SELECT t FROM tok) THEN NULL ELSE FK060_3 END AS DOUBLE) AS FK060_3,
         CAST(CASE WHEN FK060_4 IN (SELECT t FROM tok) THEN NULL ELSE FK060_4 END AS DOUBLE) AS FK060_4,
         CAST(CASE WHEN FK070 IN (SELECT t FROM tok) THEN NULL ELSE FK070 END AS TINYINT) AS FK070,
         CAST(CASE WHEN FK090 IN (SELECT t FROM tok) THEN NULL ELSE FK090 END AS TINYINT) AS FK090,
         CAST(CASE WHEN FK060 IN (SELECT t FROM tok) THEN NULL ELSE FK060 END AS DOUBLE) AS FK060,
         CAST(CASE WHEN FK250 IN (SELECT t FROM tok) THEN NULL ELSE FK250 END AS FLOAT) AS FK250,
         CAST(CASE WHEN FK075 IN (SELECT t FROM tok) THEN NULL ELSE FK075 END AS TINYINT) AS FK075,
         CAST(CASE WHEN FK080 IN (SELECT t FROM tok) THEN NULL ELSE FK080 END AS SMALLINT) AS FK080,
         CASE WHEN FK220 IN (SELECT t FROM tok) THEN NULL ELSE FK220 END AS FK220,
         CASE WHEN FK230 IN (SELECT t FROM tok) THEN NULL ELSE FK230 END AS FK230
  FROM person_roster
),
f AS (
  SELECT wave,
         CASE WHEN FKIMLIK IN (SELECT t FROM tok) THEN NULL ELSE FKIMLIK END AS FKIMLIK,
         CASE WHEN HKIMLIK IN (SELECT t FROM tok) THEN NULL ELSE HKIMLIK END AS HKIMLIK,
         CAST(CASE WHEN FB010 IN (SELECT t FROM tok) THEN NULL ELSE FB010 END AS SMALLINT) AS FB010,
         CAST(CASE WHEN FG010 IN (SELECT t FROM tok) THEN NULL ELSE FG010 END AS DOUBLE) AS FG010,
         CAST(CASE WHEN FI340A IN (SELECT t FROM tok) THEN NULL ELSE FI340A END AS TINYINT) AS FI340A,
         CAST(CASE WHEN FI340B IN (SELECT t FROM tok) THEN NULL ELSE FI340B END AS TINYINT) AS FI340B,
         CAST(CASE WHEN FI340C IN (SELECT t FROM tok) THEN NULL ELSE FI340C END AS TINYINT) AS FI340C,
         CAST(CASE WHEN FI340D IN (SELECT t FROM tok) THEN NULL ELSE FI340D END AS TINYINT) AS FI340D,
         CAST(CASE WHEN FI340E IN (SELECT t FROM tok) THEN NULL ELSE FI340E END AS TINYINT) AS FI340E,
         CAST(CASE WHEN FI340F IN (SELECT t FROM tok) THEN NULL ELSE FI340F END AS TINYINT) AS FI340F,
         CAST(CASE WHEN FI340G IN (SELECT t FROM tok) THEN NULL ELSE FI340G END AS TINYINT) AS FI340G,
         CAST(CASE WHEN FI340H IN (SELECT t FROM tok) THEN NULL ELSE FI340H END AS TINYINT) AS FI340H,
         CAST(CASE WHEN FI340I IN (SELECT t FROM tok) THEN NULL ELSE FI340I END AS TINYINT) AS FI340I,
         CAST(CASE WHEN FI340J IN (SELECT t FROM tok) THEN NULL ELSE FI340J END AS TINYINT) AS FI340J,
         CAST(CASE WHEN FI340K IN (SELECT t FROM tok) THEN NULL ELSE FI340K END AS TINYINT) AS FI340K,
         CAST(CASE WHEN FI340L IN (SELECT t FROM tok) THEN NULL ELSE FI340L END AS TINYINT) AS FI340L
  FROM person_survey
),
h AS (
  SELECT wave,
         CASE WHEN HKIMLIK IN (SELECT t FROM tok) THEN NULL ELSE HKIMLIK END AS HKIMLIK,
         CAST(CASE WHEN HB010 IN (SELECT t FROM tok) THEN NULL ELSE HB010 END AS SMALLINT) AS FB010,
         CAST(CASE WHEN HB020 IN (SELECT t FROM tok) THEN NULL ELSE HB020 END AS TINYINT) AS HB020,
         CAST(CASE WHEN HG110 IN (SELECT t FROM tok) THEN NULL ELSE HG110 END AS DOUBLE) AS HG110
  FROM household_survey
),
hk AS (
  SELECT wave,
         CASE WHEN HKIMLIK IN (SELECT t FROM tok) THEN NULL ELSE HKIMLIK END AS HKIMLIK,
         CAST(CASE WHEN HK010 IN (SELECT t FROM tok) THEN NULL ELSE HK010 END AS SMALLINT) AS FB010,
         CAST(CASE WHEN HK110 IN (SELECT t FROM tok) THEN NULL ELSE HK110 END AS TINYINT) AS HK110
  FROM household_roster
),
joined AS (
  SELECT hk.wave, fk.FKIMLIK, hk.HKIMLIK, hk.FB010, f.FG010, h.HG110, h.HB020, hk.HK110,
         fk.FK060_2, fk.FK060_3, fk.FK060_4, fk.FK070, fk.FK090,
         fk.FK060, fk.FK250, fk.FK075, fk.FK080, fk.FK220, fk.FK230,
         f.FI340A, f.FI340B, f.FI340C, f.FI340D, f.FI340E, f.FI340F, f.FI340G, f.FI340H, f.FI340I, f.FI340J, f.FI340K, f.FI340L,
         CASE WHEN fk.FK060_4 IS NOT NULL THEN 4 WHEN fk.FK060_3 IS NOT NULL THEN 3
              WHEN fk.FK060_2 IS NOT NULL THEN 2 END AS tier
  FROM f
  RIGHT JOIN fk ON f.wave = fk.wave AND f.FKIMLIK IS NOT DISTINCT FROM fk.FKIMLIK
                AND f.HKIMLIK IS NOT DISTINCT FROM fk.HKIMLIK AND f.FB010 IS NOT DISTINCT FROM fk.FB010
  LEFT JOIN h ON h.wave = fk.wave AND h.HKIMLIK IS NOT DISTINCT FROM fk.HKIMLIK AND h.FB010 IS NOT DISTINCT FROM fk.FB010
  RIGHT JOIN hk ON hk.wave = fk.wave AND hk.HKIMLIK IS NOT DISTINCT FROM fk.HKIMLIK AND hk.FB010 IS NOT DISTINCT FROM fk.FB010
),
assembled AS (
  SELECT *, CAST(CASE WHEN FKIMLIK IS NULL THEN NULL
                      ELSE max(tier) OVER (PARTITION BY wave, FKIMLIK) END AS TINYINT) AS max_panel_length
  FROM joined
),
keyed AS (
  SELECT wave, FKIMLIK AS individual_id, HKIMLIK AS household_id, FB010 AS survey_year, max_panel_length,
         FK060_2 AS panel_weight_2y, FK060_3 AS panel_weight_3y, FK060_4 AS panel_weight_4y,
         FK070 AS age, FK090 AS sex, HB020 AS urban_rural, HG110 AS hh_total_disposable_income,
         FK060 AS cross_weight, FK250 AS equivalence_weight, FK075, FK080, FK220, FK230,
         FI340A, FI340B, FI340C, FI340D, FI340E, FI340F, FI340G, FI340H, FI340I, FI340J, FI340K, FI340L,
         FG010, HG110, HB020, HK110
  FROM assembled
),
dup_ids AS (
  SELECT DISTINCT individual_id FROM (
    SELECT wave, max_panel_length, survey_year, individual_id FROM keyed
    GROUP BY wave, max_panel_length, survey_year, individual_id HAVING count(*) > 1)
),
panel AS (
  SELECT k.*, EXISTS (SELECT 1 FROM dup_ids d WHERE d.individual_id IS NOT DISTINCT FROM k.individual_id) AS is_duplicate
  FROM keyed k
)
