SELECT platform_name AS platform, restaurant_id, restaurant_name,
       (SELECT count(*) FROM delivery_orders WHERE restaurant_id = r.restaurant_id) AS order_count,
       (SELECT count(*) FROM ratings WHERE restaurant_id = r.restaurant_id) AS rating_count,
       (SELECT max(order_datetime) FROM delivery_orders WHERE restaurant_id = r.restaurant_id)
           AS last_order_at
FROM platforms
LEFT JOIN restaurants r USING (platform_id)
