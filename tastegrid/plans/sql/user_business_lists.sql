SELECT user_id, list(DISTINCT business_id ORDER BY business_id) AS business_ids,
       CAST(count(DISTINCT business_id) AS INTEGER) AS n_businesses
FROM reviews GROUP BY user_id
