{panel}
SELECT individual_id, CAST(count(DISTINCT wave) AS BIGINT) AS n_waves, min(wave) AS first_wave, max(wave) AS last_wave,
       CAST(count(DISTINCT survey_year) AS BIGINT) AS n_years, CAST(count(*) AS BIGINT) AS n_rows
FROM panel WHERE individual_id IS NOT NULL GROUP BY individual_id
