{panel}
, snap AS (SELECT * FROM panel p WHERE survey_year = (SELECT max(survey_year) FROM panel q WHERE q.wave = p.wave))
SELECT wave, max_panel_length, CAST(count(*) AS BIGINT) AS n,
       round_even(avg(CASE WHEN sex IS NULL THEN NULL WHEN sex = 2 THEN 1.0 ELSE 0.0 END) * 100, 1) AS pct_female,
       round_even(avg(CASE WHEN wave = '06070809' THEN NULL ELSE age END), 1) AS mean_age,
       round_even(avg(CASE WHEN urban_rural IS NULL THEN NULL WHEN urban_rural = 1 THEN 1.0 ELSE 0.0 END) * 100, 1) AS pct_urban,
       round_even(quantile_cont(hh_total_disposable_income, 0.5), 1) AS median_hh_income
FROM snap WHERE max_panel_length IS NOT NULL
GROUP BY wave, max_panel_length
