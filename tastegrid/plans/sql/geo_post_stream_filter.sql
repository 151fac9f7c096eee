SELECT DISTINCT post_id, created_at, coordinates[2] AS latitude, coordinates[1] AS longitude,
       CAST(ingested_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS ingested_at
FROM geo_posts
WHERE coordinates IS NOT NULL AND len(coordinates) >= 2
  AND coordinates[1] IS NOT NULL AND coordinates[2] IS NOT NULL
  AND coordinates[2] >= 35.0 AND coordinates[2] <= 37.0
  AND coordinates[1] >= -116.0 AND coordinates[1] <= -114.0
