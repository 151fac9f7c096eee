WITH parsed AS (
  SELECT DISTINCT post_id, try_strptime(created_at, '%a %b %d %H:%M:%S +0000 %Y') AS ts,
         coordinates[2] AS latitude, coordinates[1] AS longitude,
         CAST(ingested_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS ingested
  FROM geo_posts
  WHERE coordinates IS NOT NULL AND len(coordinates) >= 2
    AND coordinates[1] IS NOT NULL AND coordinates[2] IS NOT NULL
)
SELECT date_trunc('hour', ts) AS window_start,
       CAST(10 * floor((latitude - 36.0) / 0.0304168) + floor((longitude + 115.34807) / 0.034807) AS INTEGER) AS cell,
       count(*) AS n
FROM parsed
WHERE ts IS NOT NULL
  AND floor((latitude - 36.0) / 0.0304168) BETWEEN 0 AND 9
  AND floor((longitude + 115.34807) / 0.034807) BETWEEN 0 AND 9
  AND ingested <= date_trunc('hour', ts) + INTERVAL 3 HOUR
GROUP BY ALL
