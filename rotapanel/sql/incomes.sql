-- Household members with their equivalised income (x) and weight (w), and the
-- figures of each wave and year over them, the Gini index over all pairs.
{panel}
, listed AS (
  SELECT wave, survey_year, household_id, individual_id, max(CAST(equivalence_weight AS DOUBLE)) AS units, max(cross_weight) AS w
  FROM panel WHERE survey_year IS NOT NULL AND household_id IS NOT NULL AND individual_id IS NOT NULL
  GROUP BY wave, survey_year, household_id, individual_id
),
homes AS (
  SELECT wave, survey_year, household_id, max(hh_total_disposable_income) AS income FROM panel GROUP BY wave, survey_year, household_id
),
shared AS (
  SELECT wave, survey_year, household_id, CASE WHEN count(*) = count(units) AND sum(units) <> 0 THEN any_value(income) / sum(units) END AS x
  FROM listed JOIN homes USING (wave, survey_year, household_id) GROUP BY wave, survey_year, household_id
),
incomes AS (
  SELECT wave, survey_year, household_id, individual_id, x, w
  FROM listed JOIN shared USING (wave, survey_year, household_id) WHERE x IS NOT NULL
),
counted AS (SELECT * FROM incomes WHERE w > 0),
medians AS (
  SELECT wave, survey_year, min(x) AS median_income FROM (
    SELECT *, sum(CAST(w AS DECIMAL(28, 12))) OVER (PARTITION BY wave, survey_year ORDER BY x RANGE UNBOUNDED PRECEDING) AS upto,
           sum(CAST(w AS DECIMAL(28, 12))) OVER (PARTITION BY wave, survey_year) AS total
    FROM counted) WHERE 2 * upto >= total GROUP BY wave, survey_year
)
