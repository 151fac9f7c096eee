WITH area AS (
  SELECT business_id,
         CAST(10 * floor((latitude - 36.0) / 0.0304168) + floor((longitude + 115.34807) / 0.034807) AS INTEGER) AS cell
  FROM businesses
  WHERE list_contains(categories, 'Restaurants')
    AND latitude >= 35.0 AND latitude <= 37.0 AND longitude >= -116.0 AND longitude <= -114.0
    AND floor((latitude - 36.0) / 0.0304168) BETWEEN 0 AND 9
    AND floor((longitude + 115.34807) / 0.034807) BETWEEN 0 AND 9
),
rec AS (SELECT b.* FROM businesses b JOIN area a USING (business_id)),
long AS (
  SELECT business_id, 'Ages Allowed' AS field, struct_extract(attributes, 'Ages Allowed') AS value FROM rec
  UNION ALL SELECT business_id, 'Alcohol', struct_extract(attributes, 'Alcohol') FROM rec
  UNION ALL SELECT business_id, 'Attire', struct_extract(attributes, 'Attire') FROM rec
  UNION ALL SELECT business_id, 'BYOB/Corkage', struct_extract(attributes, 'BYOB/Corkage') FROM rec
  UNION ALL SELECT business_id, 'Noise Level', struct_extract(attributes, 'Noise Level') FROM rec
  UNION ALL SELECT business_id, 'Price Range', CAST(struct_extract(attributes, 'Price Range') AS VARCHAR) FROM rec
  UNION ALL SELECT business_id, 'Smoking', struct_extract(attributes, 'Smoking') FROM rec
  UNION ALL SELECT business_id, 'Wi-Fi', struct_extract(attributes, 'Wi-Fi') FROM rec
)
SELECT business_id, field, value FROM long
WHERE value IS NOT NULL AND NOT (
  (field = 'Ages Allowed' AND value IN ('18plus', '21plus', 'allages'))
  OR (field = 'Alcohol' AND value IN ('beer_and_wine', 'full_bar', 'none'))
  OR (field = 'Attire' AND value IN ('casual', 'formal', 'dressy'))
  OR (field = 'BYOB/Corkage' AND value IN ('no', 'yes_free', 'yes_corkage'))
  OR (field = 'Noise Level' AND value IN ('very_loud', 'loud', 'quiet', 'average'))
  OR (field = 'Price Range' AND value IN ('1', '2', '3', '4'))
  OR (field = 'Smoking' AND value IN ('outdoor', 'yes', 'no'))
  OR (field = 'Wi-Fi' AND value IN ('free', 'paid', 'no')))
