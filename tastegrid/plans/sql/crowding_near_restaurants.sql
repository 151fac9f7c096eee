WITH area AS (
  SELECT business_id, latitude, longitude,
         CAST(10 * floor((latitude - 36.0) / 0.0304168) + floor((longitude + 115.34807) / 0.034807) AS INTEGER) AS cell
  FROM businesses
  WHERE list_contains(categories, 'Restaurants')
    AND latitude >= 35.0 AND latitude <= 37.0 AND longitude >= -116.0 AND longitude <= -114.0
    AND floor((latitude - 36.0) / 0.0304168) BETWEEN 0 AND 9
    AND floor((longitude + 115.34807) / 0.034807) BETWEEN 0 AND 9
),
parsed AS (
  SELECT post_id, try_strptime(created_at, '%a %b %d %H:%M:%S +0000 %Y') AS ts,
         coordinates[2] AS latitude, coordinates[1] AS longitude
  FROM geo_posts
  WHERE coordinates IS NOT NULL AND len(coordinates) >= 2
    AND coordinates[1] IS NOT NULL AND coordinates[2] IS NOT NULL
),
clean AS (SELECT DISTINCT post_id, ts, latitude, longitude FROM parsed WHERE ts IS NOT NULL),
near AS (
  SELECT a.business_id, hour(p.ts) AS hour, count(*) AS n
  FROM area a JOIN clean p
    ON p.latitude BETWEEN a.latitude - 0.005 AND a.latitude + 0.005
   AND p.longitude BETWEEN a.longitude - 0.007 AND a.longitude + 0.007
  WHERE 2 * 6371000 * asin(sqrt(pow(sin(radians(p.latitude - a.latitude) / 2), 2)
        + cos(radians(p.latitude)) * cos(radians(a.latitude)) * pow(sin(radians(p.longitude - a.longitude) / 2), 2))) <= 500
  GROUP BY ALL
)
SELECT a.business_id, CAST(h.hour AS INTEGER) AS hour, coalesce(n, 0) AS n, coalesce(n, 0) / 100.0 AS penalty
FROM area a CROSS JOIN range(24) h(hour) LEFT JOIN near USING (business_id, hour)
