SELECT DISTINCT review_id, user_id, business_id, CAST(stars AS INTEGER) AS stars, try_strptime(date, '%Y-%m-%d')::DATE AS date
FROM reviews
WHERE stars BETWEEN 1 AND 5 AND business_id IN (SELECT business_id FROM businesses)
