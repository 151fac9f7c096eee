WITH p AS (
  SELECT CASE WHEN json_valid(trim(value)) THEN CAST(trim(value) AS JSON) END AS j FROM user_lines
),
v AS (
  SELECT j FROM p
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.user_id') = 'VARCHAR' AND json_extract_string(j, '$.user_id') <> ''
)
SELECT DISTINCT json_extract_string(j, '$.user_id') AS user_id,
       CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS name,
       CASE WHEN json_type(j, '$.average_stars') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract(j, '$.average_stars') AS DOUBLE) END AS average_stars,
       CASE WHEN json_type(j, '$.member_since') = 'VARCHAR' THEN json_extract_string(j, '$.member_since') END AS member_since,
       CASE WHEN json_type(j, '$.fans') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.fans') AS BIGINT) END AS fans,
       CAST(CASE WHEN json_type(j, '$.friends') = 'ARRAY' THEN json_array_length(j, '$.friends') ELSE 0 END AS INTEGER) AS n_friends,
       CASE WHEN json_type(j, '$.elite') = 'ARRAY' THEN CAST(json_extract(j, '$.elite') AS BIGINT[])
            ELSE CAST([] AS BIGINT[]) END AS elite
FROM v
