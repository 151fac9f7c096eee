SELECT CAST(row_number() OVER (ORDER BY business_id) AS BIGINT) AS line_no,
       business_id || chr(9) || CAST(n AS VARCHAR) AS line
FROM (SELECT business_id, count(DISTINCT review_id) AS n FROM reviews GROUP BY business_id)
