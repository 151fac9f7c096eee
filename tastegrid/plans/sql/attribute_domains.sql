WITH area AS (
  SELECT business_id,
         CAST(10 * floor((latitude - 36.0) / 0.0304168) + floor((longitude + 115.34807) / 0.034807) AS INTEGER) AS cell
  FROM businesses
  WHERE list_contains(categories, 'Restaurants')
    AND latitude >= 35.0 AND latitude <= 37.0 AND longitude >= -116.0 AND longitude <= -114.0
    AND floor((latitude - 36.0) / 0.0304168) BETWEEN 0 AND 9
    AND floor((longitude + 115.34807) / 0.034807) BETWEEN 0 AND 9
),
rec AS (SELECT b.* FROM businesses b JOIN area a USING (business_id))
SELECT field, value, count(*) AS n FROM (
  SELECT 'Ages Allowed' AS field, struct_extract(attributes, 'Ages Allowed') AS value FROM rec
  UNION ALL SELECT 'Alcohol', struct_extract(attributes, 'Alcohol') FROM rec
  UNION ALL SELECT 'Attire', struct_extract(attributes, 'Attire') FROM rec
  UNION ALL SELECT 'BYOB/Corkage', struct_extract(attributes, 'BYOB/Corkage') FROM rec
  UNION ALL SELECT 'Noise Level', struct_extract(attributes, 'Noise Level') FROM rec
  UNION ALL SELECT 'Price Range', CAST(struct_extract(attributes, 'Price Range') AS VARCHAR) FROM rec
  UNION ALL SELECT 'Smoking', struct_extract(attributes, 'Smoking') FROM rec
  UNION ALL SELECT 'Wi-Fi', struct_extract(attributes, 'Wi-Fi') FROM rec)
GROUP BY field, value
