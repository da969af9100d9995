SELECT variable_code, arg_min(variable_name, row_no) AS variable_name
FROM codebook_names WHERE variable_code IS NOT NULL GROUP BY variable_code
