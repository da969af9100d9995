{panel}
, rows AS (
  SELECT replace(individual_id, ' ', '') AS individual_id, replace(household_id, ' ', '') AS household_id, survey_year, wave, sex,
         CASE WHEN wave <> '06070809' THEN age END AS age, urban_rural, hh_total_disposable_income AS income
  FROM panel WHERE individual_id IS NOT NULL AND household_id IS NOT NULL AND survey_year IS NOT NULL
)
SELECT individual_id, household_id, survey_year, count(DISTINCT wave) AS n_waves, max(wave) AS last_wave,
       first(sex ORDER BY wave DESC, sex DESC) FILTER (WHERE sex IS NOT NULL) AS sex,
       first(age ORDER BY wave DESC, age DESC) FILTER (WHERE age IS NOT NULL) AS age,
       first(urban_rural ORDER BY wave DESC, urban_rural DESC) FILTER (WHERE urban_rural IS NOT NULL) AS urban_rural,
       first(income ORDER BY wave DESC, income DESC) FILTER (WHERE income IS NOT NULL) AS hh_total_disposable_income
FROM rows GROUP BY individual_id, household_id, survey_year
