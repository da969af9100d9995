{incomes}
, pairs AS (
  SELECT a.wave, a.survey_year, sum(a.w * b.w * abs(a.x - b.x)) AS apart
  FROM counted a JOIN counted b ON a.wave = b.wave AND a.survey_year = b.survey_year GROUP BY a.wave, a.survey_year
)
SELECT wave, survey_year, count(*) AS n_people, median_income, 0.6 * median_income AS poverty_line,
       100 * coalesce(sum(w) FILTER (WHERE x < 0.6 * median_income), 0) / sum(w) AS poverty_rate,
       any_value(apart) / nullif(2 * sum(w) * sum(w * x), 0) AS gini
FROM counted JOIN medians USING (wave, survey_year) JOIN pairs USING (wave, survey_year)
GROUP BY wave, survey_year, median_income
