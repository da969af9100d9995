{panel}
SELECT wave, CAST(count(*) FILTER (WHERE individual_id IS NULL) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT household_id) FILTER (WHERE individual_id IS NULL)
            + coalesce(max(CASE WHEN household_id IS NULL THEN 1 ELSE 0 END) FILTER (WHERE individual_id IS NULL), 0) AS BIGINT) AS n_households
FROM panel GROUP BY wave
