WITH sales AS (
    SELECT restaurant_id, restaurant_name, platform_name AS platform,
           count(*) AS order_count,
           coalesce(sum(order_value), 0)::DECIMAL(20, 2) AS total_revenue,
           coalesce(avg(order_value), 0) AS avg_order_value,
           count(*) FILTER (order_status SIMILAR TO '(REJECTED|CANCELLED).*') AS failed
    FROM delivery_orders
    JOIN restaurants r USING (restaurant_id)
    JOIN platforms p ON p.platform_id = r.platform_id
    GROUP BY ALL
)
SELECT restaurant_id,
       (row_number() OVER (ORDER BY total_revenue DESC, platform, restaurant_name))::INT AS place,
       restaurant_name, platform, order_count, total_revenue, avg_order_value,
       ((20000 * failed + order_count) // nullif(2 * order_count, 0) * 0.01)::DECIMAL(5, 2)
           AS failure_rate_percent
FROM sales
QUALIFY place <= 10
