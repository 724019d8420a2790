SELECT order_id,
       (row_number() OVER (ORDER BY order_value DESC, order_id))::INT AS place,
       restaurant_name, platform_name AS platform, order_value, order_datetime, order_status
FROM delivery_orders
JOIN restaurants r USING (restaurant_id)
JOIN platforms p ON p.platform_id = r.platform_id
WHERE order_value > (SELECT avg(order_value) + 2 * stddev_samp(order_value) FROM delivery_orders)
QUALIFY place <= 5
