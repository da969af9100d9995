{panel}
SELECT CAST(count(DISTINCT individual_id) AS BIGINT) AS n_people FROM panel
