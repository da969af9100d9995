{panel}
, py AS (SELECT individual_id, survey_year, wave FROM panel WHERE individual_id IS NOT NULL AND survey_year IS NOT NULL),
latest AS (SELECT individual_id, survey_year, max(wave) AS wave, CAST(count(DISTINCT wave) AS BIGINT) AS n_waves FROM py GROUP BY ALL)
SELECT l.individual_id, l.survey_year, l.wave, l.n_waves,
       CAST((SELECT count(*) FROM py WHERE py.individual_id = l.individual_id AND py.survey_year = l.survey_year AND py.wave = l.wave) AS BIGINT) AS n_rows
FROM latest l
