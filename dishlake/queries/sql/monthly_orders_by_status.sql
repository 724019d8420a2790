SELECT date_trunc('month', order_datetime)::DATE AS order_month,
       order_status,
       count(*) AS order_count,
       sum(order_value)::DECIMAL(20, 2) AS total_value
FROM delivery_orders
JOIN restaurants r USING (restaurant_id)
JOIN platforms p ON p.platform_id = r.platform_id
WHERE platform_name = 'DeliveryPlatform1'
  AND order_datetime >= TIMESTAMP '2024-07-01'
  AND restaurant_name NOT LIKE '%Miller''s%'
GROUP BY ALL
