SELECT business_id, count(DISTINCT review_id) AS n FROM reviews GROUP BY business_id
