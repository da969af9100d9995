{panel}
SELECT wave, individual_id AS FKIMLIK, household_id AS HKIMLIK, survey_year AS FB010, FG010, HG110, HB020, HK110, max_panel_length
FROM panel
