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
per AS (SELECT user_id, count(*) AS n FROM likes GROUP BY user_id)
SELECT CAST(t.t AS INTEGER) AS more_than,
       CAST(count(per.user_id) AS BIGINT) AS users,
       CAST(coalesce(sum(per.n), 0) AS BIGINT) AS likes
FROM (VALUES (0), (5), (10), (15), (20), (30), (40), (50), (75), (100)) t(t)
LEFT JOIN per ON per.n > t.t
GROUP BY t.t
