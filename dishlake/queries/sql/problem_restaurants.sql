WITH sales AS (
    SELECT restaurant_id, restaurant_name, platform_name AS platform,
           count(*) AS total_orders,
           count(*) FILTER (starts_with(order_status, 'REJECTED')) AS failed_orders,
           avg(restaurant_wait_time_minutes) AS avg_wait_time,
           avg(prep_time_minutes) AS avg_prep_time
    FROM delivery_orders
    JOIN restaurants r USING (restaurant_id)
    JOIN platforms p ON p.platform_id = r.platform_id
    GROUP BY ALL
)
SELECT restaurant_id, (row_number() OVER worst_first)::INT AS place,
       restaurant_name, platform, total_orders, failed_orders,
       ((2000 * failed_orders + total_orders) // nullif(2 * total_orders, 0) * 0.1)::DECIMAL(4, 1)
           AS failure_percent,
       avg_wait_time, avg_prep_time,
       (avg_wait_time > 15) IS TRUE AS high_wait,
       (avg_prep_time > 20) IS TRUE AS long_prep
FROM sales
WHERE total_orders >= 3 AND 5 * failed_orders > total_orders
WINDOW worst_first AS (ORDER BY failed_orders / total_orders DESC, platform, restaurant_name)
QUALIFY place <= 3
