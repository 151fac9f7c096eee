SELECT DISTINCT review_id, user_id, business_id, stars FROM reviews WHERE stars > 3
