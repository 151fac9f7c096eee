WITH area AS (
  SELECT business_id,
         CAST(10 * floor((latitude - 36.0) / 0.0304168) + floor((longitude + 115.34807) / 0.034807) AS INTEGER) AS cell
  FROM businesses
  WHERE list_contains(categories, 'Restaurants')
    AND latitude >= 35.0 AND latitude <= 37.0 AND longitude >= -116.0 AND longitude <= -114.0
    AND floor((latitude - 36.0) / 0.0304168) BETWEEN 0 AND 9
    AND floor((longitude + 115.34807) / 0.034807) BETWEEN 0 AND 9
),
likes AS (
  SELECT DISTINCT review_id, user_id, CAST(stars AS INTEGER) AS stars, business_id
  FROM reviews
  WHERE stars > 3 AND business_id IN (SELECT business_id FROM area)
),
lines AS (
  SELECT CASE WHEN json_valid(trim(value)) THEN CAST(trim(value) AS JSON) END AS j FROM user_lines
),
friends AS (
  SELECT DISTINCT user_id, json_extract_string(friend, '$') AS friend_id
  FROM (
    SELECT json_extract_string(j, '$.user_id') AS user_id, unnest(CAST(json_extract(j, '$.friends') AS JSON[])) AS friend
    FROM lines
    WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.user_id') = 'VARCHAR'
      AND json_extract_string(j, '$.user_id') <> '' AND json_type(j, '$.friends') = 'ARRAY'
  )
  WHERE json_type(friend) = 'VARCHAR' AND json_extract_string(friend, '$') <> user_id
),
votes AS (
  SELECT f.user_id, l.business_id, count(*) AS friends
  FROM friends f JOIN (SELECT DISTINCT user_id, business_id FROM likes) l ON l.user_id = f.friend_id
  GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY friends DESC, business_id) AS rank FROM votes
)
SELECT user_id, rank, business_id, friends FROM ranked WHERE rank <= 200
