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
per_cell AS (
  SELECT l.user_id, a.cell, count(*) AS likes FROM likes l JOIN area a USING (business_id) GROUP BY ALL
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, cell, likes, share FROM (
  SELECT user_id, cell, likes, CAST(likes AS DOUBLE) / sum(likes) OVER (PARTITION BY user_id) AS share,
         row_number() OVER (PARTITION BY user_id ORDER BY likes DESC, cell) AS rank
  FROM per_cell)
WHERE rank <= 3
