{incomes}
, poverty AS (
  SELECT wave, individual_id, survey_year, bool_or(x < 0.6 * median_income) AS poor
  FROM incomes JOIN medians USING (wave, survey_year) GROUP BY wave, individual_id, survey_year
),
weights AS (SELECT wave, individual_id, max(panel_weight_4y) AS w4 FROM panel GROUP BY wave, individual_id),
people AS (
  SELECT a.wave, w4, d.poor AND CAST(a.poor AS INT) + CAST(b.poor AS INT) + CAST(c.poor AS INT) >= 2 AS persistent
  FROM poverty a
  JOIN poverty b ON b.wave = a.wave AND b.individual_id = a.individual_id AND b.survey_year = 2000 + CAST(a.wave[3:4] AS INT)
  JOIN poverty c ON c.wave = a.wave AND c.individual_id = a.individual_id AND c.survey_year = 2000 + CAST(a.wave[5:6] AS INT)
  JOIN poverty d ON d.wave = a.wave AND d.individual_id = a.individual_id AND d.survey_year = 2000 + CAST(a.wave[7:8] AS INT)
  JOIN weights w ON w.wave = a.wave AND w.individual_id = a.individual_id
  WHERE a.survey_year = 2000 + CAST(a.wave[1:2] AS INT) AND w4 > 0
)
SELECT wave, count(*) AS n_people, count(*) FILTER (WHERE persistent) AS n_persistent,
       100 * coalesce(sum(w4) FILTER (WHERE persistent), 0) / sum(w4) AS persistent_rate
FROM people GROUP BY wave
