WITH entries AS (
WITH cleaned AS (
  SELECT row_no,
         nullif(regexp_replace(variable_name, '^[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS variable_name,
         nullif(regexp_replace(variable_code, '^[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS source_code,
         nullif(regexp_replace(label_en, '^[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS label,
         nullif(regexp_replace(topic, '^[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS topic,
         nullif(regexp_replace(value_labels, '^[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS value_labels
  FROM codebook_labels
)
SELECT variable_name, arg_max(source_code, row_no) AS source_code, arg_max(label, row_no) AS label,
       arg_max(topic, row_no) AS topic, arg_max(value_labels, row_no) AS value_labels
FROM cleaned WHERE variable_name IS NOT NULL GROUP BY variable_name
),
pieces AS (
  SELECT variable_name, piece, i
  FROM entries, LATERAL (
    SELECT unnest(string_split(value_labels, '|')) AS piece,
           unnest(range(1, len(string_split(value_labels, '|')) + 1)) AS i
  ) AS p
  WHERE value_labels IS NOT NULL AND contains(value_labels, '=')
),
pairs AS (
  SELECT variable_name, i,
         regexp_replace(substr(piece, 1, instr(piece, '=') - 1), '^[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS raw_code,
         regexp_replace(substr(piece, instr(piece, '=') + 1), '^[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS label
  FROM pieces WHERE instr(piece, '=') > 0
),
coded AS (
  SELECT variable_name, i, CAST(CAST(raw_code AS HUGEINT) AS VARCHAR) AS code, label
  FROM pairs WHERE regexp_full_match(raw_code, '[+-]?[0-9]+')
)
SELECT variable_name, code, label FROM (
  SELECT *, row_number() OVER (PARTITION BY variable_name, code ORDER BY i DESC) AS r FROM coded
) WHERE r = 1
