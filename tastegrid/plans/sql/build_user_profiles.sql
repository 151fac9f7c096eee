WITH area AS (
  SELECT business_id,
         CAST(10 * floor((latitude - 36.0) / 0.0304168) + floor((longitude + 115.34807) / 0.034807) AS INTEGER) AS cell
  FROM businesses
  WHERE list_contains(categories, 'Restaurants')
    AND latitude >= 35.0 AND latitude <= 37.0 AND longitude >= -116.0 AND longitude <= -114.0
    AND floor((latitude - 36.0) / 0.0304168) BETWEEN 0 AND 9
    AND floor((longitude + 115.34807) / 0.034807) BETWEEN 0 AND 9
),
likes AS (
  SELECT DISTINCT review_id, user_id, CAST(stars AS INTEGER) AS stars, business_id
  FROM reviews
  WHERE stars > 3 AND business_id IN (SELECT business_id FROM area)
),
vec AS (
  SELECT b.business_id, [
      CASE WHEN struct_extract(b.attributes, 'Accepts Credit Cards') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(b.attributes, 'Accepts Insurance') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(b.attributes, 'Ages Allowed') = '18plus' THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(b.attributes, 'Ages Allowed') = '21plus' THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(b.attributes, 'Ages Allowed') = 'allages' THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(b.attributes, 'Alcohol') = 'beer_and_wine' THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(b.attributes, 'Alcohol') = 'full_bar' THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(b.attributes, 'Attire') = 'casual' THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(b.attributes, 'Attire') = 'formal' THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(b.attributes, 'Attire') = 'dressy' THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(b.attributes, 'BYOB') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(b.attributes, 'BYOB/Corkage') = 'no' THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(b.attributes, 'BYOB/Corkage') = 'yes_free' THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(b.attributes, 'BYOB/Corkage') = 'yes_corkage' THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(b.attributes, 'By Appointment Only') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(b.attributes, 'Caters') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(b.attributes, 'Coat Check') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(b.attributes, 'Corkage') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(b.attributes, 'Delivery') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(b.attributes, 'Dogs Allowed') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(b.attributes, 'Drive-Thru') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(b.attributes, 'Good For Dancing') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(b.attributes, 'Good For Groups') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(b.attributes, 'Good for Kids') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(b.attributes, 'Happy Hour') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(b.attributes, 'Has TV') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(b.attributes, 'Noise Level') = 'very_loud' THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(b.attributes, 'Noise Level') = 'loud' THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(b.attributes, 'Noise Level') = 'quiet' THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(b.attributes, 'Noise Level') = 'average' THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(b.attributes, 'Open 24 Hours') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(b.attributes, 'Order at Counter') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(b.attributes, 'Outdoor Seating') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(b.attributes, 'Price Range') = 1 THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(b.attributes, 'Price Range') = 2 THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(b.attributes, 'Price Range') = 3 THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(b.attributes, 'Price Range') = 4 THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(b.attributes, 'Smoking') = 'outdoor' THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(b.attributes, 'Smoking') = 'yes' THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(b.attributes, 'Take-out') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(b.attributes, 'Takes Reservations') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(b.attributes, 'Waiter Service') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(b.attributes, 'Wheelchair Accessible') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(b.attributes, 'Wi-Fi') = 'free' THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(b.attributes, 'Wi-Fi') = 'paid' THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(struct_extract(b.attributes, 'Ambience'), 'casual') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(struct_extract(b.attributes, 'Ambience'), 'classy') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(struct_extract(b.attributes, 'Ambience'), 'divey') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(struct_extract(b.attributes, 'Ambience'), 'hipster') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(struct_extract(b.attributes, 'Ambience'), 'intimate') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(struct_extract(b.attributes, 'Ambience'), 'romantic') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(struct_extract(b.attributes, 'Ambience'), 'touristy') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(struct_extract(b.attributes, 'Ambience'), 'trendy') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(struct_extract(b.attributes, 'Ambience'), 'upscale') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(struct_extract(b.attributes, 'Dietary Restrictions'), 'dairy-free') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(struct_extract(b.attributes, 'Dietary Restrictions'), 'gluten-free') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(struct_extract(b.attributes, 'Dietary Restrictions'), 'halal') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(struct_extract(b.attributes, 'Dietary Restrictions'), 'kosher') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(struct_extract(b.attributes, 'Dietary Restrictions'), 'soy-free') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(struct_extract(b.attributes, 'Dietary Restrictions'), 'vegan') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(struct_extract(b.attributes, 'Dietary Restrictions'), 'vegetarian') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(struct_extract(b.attributes, 'Good For'), 'breakfast') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(struct_extract(b.attributes, 'Good For'), 'brunch') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(struct_extract(b.attributes, 'Good For'), 'dessert') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(struct_extract(b.attributes, 'Good For'), 'dinner') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(struct_extract(b.attributes, 'Good For'), 'latenight') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(struct_extract(b.attributes, 'Good For'), 'lunch') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(struct_extract(b.attributes, 'Music'), 'background_music') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(struct_extract(b.attributes, 'Music'), 'dj') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(struct_extract(b.attributes, 'Music'), 'jukebox') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(struct_extract(b.attributes, 'Music'), 'karaoke') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(struct_extract(b.attributes, 'Music'), 'live') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(struct_extract(b.attributes, 'Music'), 'video') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(struct_extract(b.attributes, 'Parking'), 'garage') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(struct_extract(b.attributes, 'Parking'), 'lot') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(struct_extract(b.attributes, 'Parking'), 'street') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(struct_extract(b.attributes, 'Parking'), 'valet') THEN 1 ELSE 0 END,
      CASE WHEN struct_extract(struct_extract(b.attributes, 'Parking'), 'validated') THEN 1 ELSE 0 END
    ] AS vector
  FROM businesses b JOIN area a ON a.business_id = b.business_id
),
slots AS (
  SELECT business_id, s.i - 1 AS slot, vector[s.i] AS v FROM vec, range(1, 79) s(i)
),
usums AS (
  SELECT l.user_id, s.slot, sum(s.v) AS s FROM likes l JOIN slots s USING (business_id) GROUP BY ALL
),
ucount AS (SELECT user_id, count(*) AS n FROM likes GROUP BY user_id)
SELECT u.user_id, any_value(c.n) AS n_likes, list(CAST(u.s AS DOUBLE) / c.n ORDER BY u.slot) AS profile
FROM usums u JOIN ucount c USING (user_id) WHERE c.n > 50 GROUP BY u.user_id
