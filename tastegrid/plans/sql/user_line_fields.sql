WITH p AS (
  SELECT CASE WHEN json_valid(trim(value)) THEN CAST(trim(value) AS JSON) END AS j FROM user_lines
),
o AS (SELECT CASE WHEN json_type(j) = 'OBJECT' THEN j END AS j FROM p)
SELECT CASE WHEN json_type(j, '$.user_id') = 'VARCHAR' THEN json_extract_string(j, '$.user_id') END AS user_id,
       CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS name,
       CASE WHEN json_type(j, '$.average_stars') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract(j, '$.average_stars') AS DOUBLE) END AS average_stars
FROM o
