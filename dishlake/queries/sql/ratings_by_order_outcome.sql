SELECT platform_id,
       if(platform_order_id IS NULL, 'no_order_id', coalesce(order_status, 'order_missing'))
           AS outcome,
       count(*) AS review_count,
       count(*) FILTER (rating_value <= 2) AS low_ratings,
       avg(rating_value) AS avg_rating,
       avg(total_delivery_time_minutes) AS avg_delivery_minutes
FROM ratings
LEFT JOIN delivery_orders USING (platform_id, platform_order_id)
GROUP BY ALL
