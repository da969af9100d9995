{panel}
, cells AS (
  SELECT wave, individual_id, survey_year * 12 + 0 AS month, FI340A AS activity FROM panel UNION ALL
  SELECT wave, individual_id, survey_year * 12 + 1 AS month, FI340B AS activity FROM panel UNION ALL
  SELECT wave, individual_id, survey_year * 12 + 2 AS month, FI340C AS activity FROM panel UNION ALL
  SELECT wave, individual_id, survey_year * 12 + 3 AS month, FI340D AS activity FROM panel UNION ALL
  SELECT wave, individual_id, survey_year * 12 + 4 AS month, FI340E AS activity FROM panel UNION ALL
  SELECT wave, individual_id, survey_year * 12 + 5 AS month, FI340F AS activity FROM panel UNION ALL
  SELECT wave, individual_id, survey_year * 12 + 6 AS month, FI340G AS activity FROM panel UNION ALL
  SELECT wave, individual_id, survey_year * 12 + 7 AS month, FI340H AS activity FROM panel UNION ALL
  SELECT wave, individual_id, survey_year * 12 + 8 AS month, FI340I AS activity FROM panel UNION ALL
  SELECT wave, individual_id, survey_year * 12 + 9 AS month, FI340J AS activity FROM panel UNION ALL
  SELECT wave, individual_id, survey_year * 12 + 10 AS month, FI340K AS activity FROM panel UNION ALL
  SELECT wave, individual_id, survey_year * 12 + 11 AS month, FI340L AS activity FROM panel
),
months AS (
  SELECT wave, individual_id, month, min(activity) AS activity FROM cells
  WHERE individual_id IS NOT NULL AND month IS NOT NULL AND activity IS NOT NULL
  GROUP BY wave, individual_id, month HAVING count(DISTINCT activity) = 1
),
runs AS (
  SELECT *, month - row_number() OVER (PARTITION BY wave, individual_id, activity ORDER BY month) AS run FROM months
),
spells AS (
  SELECT wave, individual_id, activity, min(month) AS first, max(month) AS last FROM runs GROUP BY wave, individual_id, activity, run
)
SELECT wave, individual_id, printf('%04d-%02d', first // 12, first % 12 + 1) AS start_month,
       printf('%04d-%02d', last // 12, last % 12 + 1) AS end_month, activity, CAST(last - first + 1 AS INT) AS n_months,
       EXISTS (SELECT 1 FROM months m WHERE m.wave = s.wave AND m.individual_id = s.individual_id AND m.month = first - 1) AS start_seen,
       EXISTS (SELECT 1 FROM months m WHERE m.wave = s.wave AND m.individual_id = s.individual_id AND m.month = last + 1) AS end_seen
FROM spells s
