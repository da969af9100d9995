WITH m AS (
  SELECT variable_code, arg_min(variable_name, row_no) AS variable_name
  FROM codebook_names WHERE variable_code IS NOT NULL GROUP BY variable_code
)
SELECT variable_name, CAST(count(*) AS BIGINT) AS n_codes, list_sort(list(variable_code)) AS codes
FROM m WHERE variable_name IS NOT NULL GROUP BY variable_name HAVING count(*) >= 2
