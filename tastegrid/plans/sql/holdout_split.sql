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
split AS (
  SELECT review_id, user_id, business_id,
         CASE WHEN CAST(('0x' || substr(md5('1|' || review_id), 1, 8)) AS BIGINT) % 10 = 9
              THEN 'test' ELSE 'train' END AS side
  FROM likes
  WHERE user_id IN (SELECT user_id FROM likes GROUP BY user_id HAVING count(*) > 50)
)
SELECT review_id, user_id, business_id, side FROM split
