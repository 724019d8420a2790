WITH cards AS (
    SELECT restaurant_id, restaurant_name, platform_name AS platform,
           count(order_id) AS order_count,
           coalesce(sum(order_value), 0)::DECIMAL(20, 2) AS total_revenue,
           count(*) FILTER (order_status SIMILAR TO '(REJECTED|CANCELLED).*') AS failed,
           avg(restaurant_wait_time_minutes) AS avg_wait_time,
           avg(prep_time_minutes) AS avg_prep_time
    FROM restaurants
    JOIN platforms USING (platform_id)
    LEFT JOIN delivery_orders USING (restaurant_id)
    GROUP BY ALL
), rated AS (
    SELECT restaurant_id, count(*) AS reviews, avg(rating_value) AS avg_rating
    FROM ratings
    GROUP BY ALL
)
SELECT restaurant_id, restaurant_name, platform, order_count, total_revenue,
       ((20000 * failed + order_count) // nullif(2 * order_count, 0) * 0.01)::DECIMAL(5, 2)
           AS failure_rate_percent,
       avg_wait_time, avg_prep_time, coalesce(reviews, 0) AS review_count, avg_rating,
       rank() OVER (PARTITION BY platform ORDER BY total_revenue DESC) AS revenue_rank
FROM cards
LEFT JOIN rated USING (restaurant_id)
