WITH sales AS (
    SELECT platform_name AS platform,
           count(r.restaurant_id) AS restaurant_count,
           count(DISTINCT r.restaurant_id) AS distinct_restaurant_count,
           count(order_id) AS order_count,
           coalesce(avg(order_value), 0) AS avg_order_value,
           coalesce(sum(order_value), 0)::DECIMAL(20, 2) AS total_revenue,
           count(*) FILTER (order_status SIMILAR TO '(REJECTED|CANCELLED).*') AS failed
    FROM platforms
    LEFT JOIN restaurants r USING (platform_id)
    LEFT JOIN delivery_orders USING (restaurant_id)
    GROUP BY ALL
)
SELECT platform,
       (row_number() OVER (ORDER BY total_revenue DESC, platform))::INT AS place,
       * EXCLUDE (platform, failed),
       ((20000 * failed + order_count) // nullif(2 * order_count, 0) * 0.01)::DECIMAL(5, 2)
           AS platform_failure_rate
FROM sales
