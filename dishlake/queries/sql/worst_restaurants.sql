WITH sales AS (
    SELECT restaurant_id, restaurant_name, platform_name AS platform,
           count(*) AS order_count,
           coalesce(sum(order_value), 0)::DECIMAL(20, 2) AS total_revenue,
           count(*) FILTER (order_status SIMILAR TO '(REJECTED|CANCELLED).*') AS failed
    FROM delivery_orders
    JOIN restaurants r USING (restaurant_id)
    JOIN platforms p ON p.platform_id = r.platform_id
    GROUP BY ALL
), rates AS (
    SELECT * EXCLUDE (failed),
           ((20000 * failed + order_count) // nullif(2 * order_count, 0) * 0.01)::DECIMAL(5, 2)
               AS failure_rate_percent
    FROM sales
    WHERE order_count >= 5
)
SELECT restaurant_id, (row_number() OVER worst_first)::INT AS place, * EXCLUDE (restaurant_id)
FROM rates
WINDOW worst_first AS (ORDER BY failure_rate_percent DESC, total_revenue, platform, restaurant_name)
QUALIFY place <= 5
