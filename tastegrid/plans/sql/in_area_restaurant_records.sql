WITH area AS (
  SELECT business_id,
         CAST(10 * floor((latitude - 36.0) / 0.0304168) + floor((longitude + 115.34807) / 0.034807) AS INTEGER) AS cell
  FROM businesses
  WHERE list_contains(categories, 'Restaurants')
    AND latitude >= 35.0 AND latitude <= 37.0 AND longitude >= -116.0 AND longitude <= -114.0
    AND floor((latitude - 36.0) / 0.0304168) BETWEEN 0 AND 9
    AND floor((longitude + 115.34807) / 0.034807) BETWEEN 0 AND 9
)
SELECT b.business_id, b.name, b.city, b.categories, b.latitude, b.longitude,
       struct_extract(b.attributes, 'Price Range') AS price_range,
       struct_extract(b.attributes, 'Noise Level') AS noise_level,
       struct_extract(b.attributes, 'Parking') AS parking
FROM businesses b JOIN area a USING (business_id)
