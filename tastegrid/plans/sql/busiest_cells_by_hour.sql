WITH parsed AS (
  SELECT post_id, try_strptime(created_at, '%a %b %d %H:%M:%S +0000 %Y') AS ts,
         coordinates[2] AS latitude, coordinates[1] AS longitude
  FROM geo_posts
  WHERE coordinates IS NOT NULL AND len(coordinates) >= 2
    AND coordinates[1] IS NOT NULL AND coordinates[2] IS NOT NULL
),
clean AS (SELECT DISTINCT post_id, ts, latitude, longitude FROM parsed WHERE ts IS NOT NULL),
counts AS (
  SELECT CAST(hour(ts) AS INTEGER) AS hour,
         CAST(10 * floor((latitude - 36.0) / 0.0304168) + floor((longitude + 115.34807) / 0.034807) AS INTEGER) AS cell,
         count(*) AS n
  FROM clean
  WHERE floor((latitude - 36.0) / 0.0304168) BETWEEN 0 AND 9
    AND floor((longitude + 115.34807) / 0.034807) BETWEEN 0 AND 9
  GROUP BY ALL
)
SELECT hour, CAST(rank AS INTEGER) AS rank, cell, n FROM (
  SELECT hour, cell, n, row_number() OVER (PARTITION BY hour ORDER BY n DESC, cell) AS rank FROM counts)
WHERE rank <= 3
