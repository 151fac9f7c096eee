WITH parsed AS (
  SELECT post_id, try_strptime(created_at, '%a %b %d %H:%M:%S +0000 %Y') AS ts,
         coordinates[2] AS latitude, coordinates[1] AS longitude
  FROM geo_posts
  WHERE coordinates IS NOT NULL AND len(coordinates) >= 2
    AND coordinates[1] IS NOT NULL AND coordinates[2] IS NOT NULL
)
SELECT DISTINCT post_id, ts, latitude, longitude, CAST(ts AS DATE) AS day
FROM parsed WHERE ts IS NOT NULL
