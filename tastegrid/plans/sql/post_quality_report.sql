WITH firsts AS (
  SELECT post_id, count(*) AS copies, min(ingested_at) AS ingested_at,
         any_value(created_at) AS created_at, any_value(coordinates) AS coordinates
  FROM geo_posts GROUP BY post_id
),
t AS (
  SELECT *, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS day,
         try_strptime(created_at, '%a %b %d %H:%M:%S +0000 %Y') AS ts,
         coordinates IS NOT NULL AND len(coordinates) >= 2 AND coordinates[1] IS NOT NULL
           AND coordinates[2] IS NOT NULL AS has_point
  FROM firsts
),
v AS (
  SELECT *, ts IS NOT NULL AND has_point AS valid,
         floor((coordinates[2] - 36.0) / 0.0304168) BETWEEN 0 AND 9
           AND floor((coordinates[1] + 115.34807) / 0.034807) BETWEEN 0 AND 9 AS on_grid
  FROM t
)
SELECT day, CAST(sum(copies) AS BIGINT) AS rows, CAST(sum(copies - 1) AS BIGINT) AS redelivered,
       count(*) FILTER (WHERE ts IS NULL) AS bad_time,
       count(*) FILTER (WHERE NOT has_point) AS no_point,
       count(*) FILTER (WHERE valid AND NOT on_grid) AS off_grid,
       count(*) FILTER (WHERE ts IS NOT NULL AND CAST(ingested_at AT TIME ZONE 'UTC' AS TIMESTAMP) > ts + INTERVAL 2 HOUR) AS late
FROM v GROUP BY day
