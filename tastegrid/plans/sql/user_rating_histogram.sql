WITH p AS (
  SELECT CASE WHEN json_valid(trim(value)) THEN CAST(trim(value) AS JSON) END AS j FROM user_lines
),
users AS (
  SELECT json_extract_string(j, '$.user_id') AS user_id,
         any_value(CASE WHEN json_type(j, '$.average_stars') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                        THEN CAST(json_extract(j, '$.average_stars') AS DOUBLE) END) AS average_stars
  FROM p
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.user_id') = 'VARCHAR' AND json_extract_string(j, '$.user_id') <> ''
  GROUP BY 1
)
SELECT CAST(floor(average_stars) AS INTEGER) AS bucket, count(*) AS n
FROM users WHERE average_stars IS NOT NULL GROUP BY 1
