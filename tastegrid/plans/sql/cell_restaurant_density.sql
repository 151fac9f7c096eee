WITH area AS (
  SELECT business_id,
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
counts AS (
  SELECT CAST(hour(ts) AS INTEGER) AS hour,
         CAST(10 * floor((latitude - 36.0) / 0.0304168) + floor((longitude + 115.34807) / 0.034807) AS INTEGER) AS cell,
         count(*) AS n
  FROM clean
  WHERE floor((latitude - 36.0) / 0.0304168) BETWEEN 0 AND 9
    AND floor((longitude + 115.34807) / 0.034807) BETWEEN 0 AND 9
  GROUP BY ALL
)
SELECT CAST(g.cell AS INTEGER) AS cell,
       (SELECT count(*) FROM area a WHERE a.cell = g.cell) AS restaurants,
       CAST(coalesce((SELECT sum(n) FROM counts c WHERE c.cell = g.cell AND c.hour = 18), 0) AS BIGINT) AS posts,
       CAST(coalesce((SELECT sum(n) FROM counts c WHERE c.cell = g.cell), 0) AS BIGINT) AS all_day_posts
FROM range(0, 100) g(cell)
