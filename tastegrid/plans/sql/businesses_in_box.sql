SELECT business_id, latitude, longitude
FROM businesses
WHERE latitude >= 35.0 AND latitude <= 37.0 AND longitude >= -116.0 AND longitude <= -114.0
