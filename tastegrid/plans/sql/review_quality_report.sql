WITH p AS (
  SELECT CASE WHEN json_valid(trim(value)) THEN CAST(trim(value) AS JSON) END AS j FROM user_lines
),
known_users AS (
  SELECT DISTINCT json_extract_string(j, '$.user_id') AS user_id FROM p
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.user_id') = 'VARCHAR' AND json_extract_string(j, '$.user_id') <> ''
),
d AS (SELECT DISTINCT review_id, user_id, business_id, stars, date FROM reviews),
c AS (
  SELECT (SELECT count(*) FROM reviews) - count(*) AS repeated_rows,
         count(*) FILTER (WHERE stars IS NULL) AS null_stars,
         count(*) FILTER (WHERE stars IS NOT NULL AND stars NOT BETWEEN 1 AND 5) AS stars_out_of_range,
         count(*) FILTER (WHERE business_id NOT IN (SELECT business_id FROM businesses)) AS unknown_business,
         count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM known_users)) AS unknown_user,
         count(*) FILTER (WHERE date IS NULL) AS null_date
  FROM d
)
SELECT issue, CAST(n AS BIGINT) AS n FROM c
UNPIVOT (n FOR issue IN (repeated_rows, null_stars, stars_out_of_range, unknown_business, unknown_user, null_date))
