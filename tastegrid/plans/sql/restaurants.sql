SELECT business_id, name, city, latitude, longitude
FROM businesses
WHERE list_contains(categories, 'Restaurants')
