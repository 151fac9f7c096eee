WITH parsed AS (
  SELECT post_id, try_strptime(created_at, '%a %b %d %H:%M:%S +0000 %Y') AS ts,
         coordinates[2] AS latitude, coordinates[1] AS longitude
  FROM geo_posts
  WHERE coordinates IS NOT NULL AND len(coordinates) >= 2
    AND coordinates[1] IS NOT NULL AND coordinates[2] IS NOT NULL
),
clean AS (SELECT DISTINCT post_id, ts, latitude, longitude FROM parsed WHERE ts IS NOT NULL),
counts AS (
  SELECT date_trunc('hour', ts) AS window_start,
         CAST(10 * floor((latitude - 36.0) / 0.0304168) + floor((longitude + 115.34807) / 0.034807) AS INTEGER) AS cell,
         count(*) AS n
  FROM clean
  WHERE floor((latitude - 36.0) / 0.0304168) BETWEEN 0 AND 9
    AND floor((longitude + 115.34807) / 0.034807) BETWEEN 0 AND 9
  GROUP BY ALL
),
compared AS (
  SELECT c.window_start, c.cell, c.n,
         coalesce((SELECT sum(b.n) FROM counts b
                   WHERE b.cell = c.cell AND hour(b.window_start) = hour(c.window_start)
                     AND b.window_start < c.window_start
                     AND b.window_start >= c.window_start - INTERVAL 7 DAY), 0) / 7.0 AS expected
  FROM counts c
  WHERE c.window_start >= (SELECT date_trunc('day', min(window_start)) FROM counts) + INTERVAL 7 DAY
)
SELECT window_start, cell, n, CAST(expected AS DOUBLE) AS expected, n - expected > 3 * sqrt(expected + 1) AS unusual
FROM compared
