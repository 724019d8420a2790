SELECT rating_id,
       (row_number() OVER (ORDER BY rating_date DESC, rating_id))::INT AS place,
       restaurant_name, platform_name AS platform, rating_value,
       left(review_comment, 80) || if(length(review_comment) > 80, '...', '') AS review_comment,
       rating_date
FROM ratings
JOIN restaurants r USING (restaurant_id)
JOIN platforms p ON p.platform_id = r.platform_id
WHERE rating_date IS NOT NULL
QUALIFY place <= 5
