{panel}
, stays AS (
  SELECT DISTINCT replace(household_id, ' ', '') AS household_id, replace(individual_id, ' ', '') AS individual_id
  FROM panel WHERE household_id IS NOT NULL
),
related AS (
  SELECT DISTINCT a.household_id AS here, b.household_id AS there FROM stays a JOIN stays b USING (individual_id)
),
lineage AS (
  WITH RECURSIVE reached(household_id, other) AS (
    SELECT DISTINCT household_id, household_id FROM stays
    UNION
    SELECT r.household_id, l.there FROM reached r JOIN related l ON l.here = r.other
  )
  SELECT household_id, min(other) AS lineage_id FROM reached GROUP BY household_id
),
sizes AS (
  SELECT lineage_id, count(DISTINCT household_id) AS n_households, count(DISTINCT individual_id) AS n_people
  FROM lineage JOIN stays USING (household_id) GROUP BY lineage_id
)
SELECT household_id, lineage_id, n_households, n_people FROM lineage JOIN sizes USING (lineage_id)
