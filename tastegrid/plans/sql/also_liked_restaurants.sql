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
liked AS (SELECT DISTINCT user_id, business_id FROM likes),
sized AS (SELECT user_id, business_id, count(*) OVER (PARTITION BY user_id) AS m FROM liked),
pairs AS (
  SELECT a.business_id, b.business_id AS other_id, count(*) AS users, sum(1.0 / (a.m - 1)) AS weight
  FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.business_id <> b.business_id
  GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY round(weight, 10) DESC, other_id) AS rank FROM pairs
)
SELECT business_id, rank, other_id, users, CAST(weight AS DOUBLE) AS weight FROM ranked WHERE rank <= 10
