{incomes}
, single AS (
  SELECT wave, survey_year, individual_id, any_value(x) AS x, any_value(w) AS w FROM counted
  GROUP BY wave, survey_year, individual_id HAVING count(*) = 1
),
ranked AS (
  SELECT *, sum(CAST(w AS DECIMAL(28, 12))) OVER (PARTITION BY wave, survey_year ORDER BY x RANGE UNBOUNDED PRECEDING) AS upto,
         sum(CAST(w AS DECIMAL(28, 12))) OVER (PARTITION BY wave, survey_year) AS total
  FROM single
),
cutoffs AS (
  SELECT wave, survey_year, k, min(x) AS cutoff FROM ranked CROSS JOIN range(1, 5) t(k) WHERE 5 * upto >= k * total GROUP BY wave, survey_year, k
),
placed AS (
  SELECT s.wave, s.survey_year, individual_id, any_value(w) AS w, CAST(1 + count(*) FILTER (WHERE cutoff < x) AS INT) AS fifth
  FROM single s JOIN cutoffs c ON s.wave = c.wave AND s.survey_year = c.survey_year GROUP BY s.wave, s.survey_year, individual_id
)
SELECT a.wave, a.survey_year AS from_year, a.fifth AS from_fifth, b.fifth AS to_fifth, count(*) AS n_people,
       100 * sum(a.w) / sum(sum(a.w)) OVER (PARTITION BY a.wave, a.survey_year, a.fifth) AS share
FROM placed a JOIN placed b ON a.wave = b.wave AND a.individual_id = b.individual_id AND b.survey_year = a.survey_year + 1
GROUP BY a.wave, a.survey_year, a.fifth, b.fifth
