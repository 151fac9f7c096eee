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
)
SELECT CAST(rank AS INTEGER) AS rank, business_id, cell, likes, likers FROM (
  SELECT a.business_id, a.cell, count(l.review_id) AS likes, count(DISTINCT l.user_id) AS likers,
         row_number() OVER (ORDER BY count(l.review_id) DESC, a.business_id) AS rank
  FROM area a LEFT JOIN likes l USING (business_id) GROUP BY a.business_id, a.cell)
WHERE rank <= 50
