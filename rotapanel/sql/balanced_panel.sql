{panel}
, rows AS (
  SELECT wave, individual_id, household_id, survey_year, max_panel_length, panel_weight_4y
  FROM panel WHERE wave = '21222324' AND individual_id IS NOT NULL AND max_panel_length >= 4
)
SELECT wave, individual_id, household_id, survey_year, max_panel_length,
       max(panel_weight_4y) OVER (PARTITION BY individual_id) AS panel_weight
FROM rows
