{panel}
, people AS (
  SELECT wave, individual_id, max(panel_weight_2y) AS panel_weight_2y, max(panel_weight_3y) AS panel_weight_3y, max(panel_weight_4y) AS panel_weight_4y
  FROM panel WHERE individual_id IS NOT NULL GROUP BY wave, individual_id
),
per_wave AS (
  SELECT wave, 'panel_weight_2y' AS weight, count(*) AS n_people, sum(panel_weight_2y) AS total, avg(panel_weight_2y) AS mean
  FROM people WHERE panel_weight_2y IS NOT NULL GROUP BY wave
  UNION ALL
  SELECT wave, 'panel_weight_3y', count(*), sum(panel_weight_3y), avg(panel_weight_3y)
  FROM people WHERE panel_weight_3y IS NOT NULL GROUP BY wave
  UNION ALL
  SELECT wave, 'panel_weight_4y', count(*), sum(panel_weight_4y), avg(panel_weight_4y)
  FROM people WHERE panel_weight_4y IS NOT NULL GROUP BY wave
),
paired AS (
  SELECT weight, lag(wave) OVER w AS from_wave, wave AS to_wave,
         CAST(lag(n_people) OVER w AS BIGINT) AS n_from, CAST(n_people AS BIGINT) AS n_to,
         lag(total) OVER w AS total_from, total AS total_to, lag(mean) OVER w AS mean_from, mean AS mean_to
  FROM per_wave WINDOW w AS (PARTITION BY weight ORDER BY wave)
)
SELECT *, total_to / nullif(total_from, 0) - 1 AS rel_change,
       coalesce(abs(total_to / nullif(total_from, 0) - 1) > 0.25, TRUE) AS flagged
FROM paired WHERE from_wave IS NOT NULL
