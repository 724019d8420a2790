WITH facts(fact_kind, fact_id, restaurant_id, fact_value, fact_time) AS (
    SELECT 'order', order_id, restaurant_id, order_value, order_datetime FROM delivery_orders
    UNION ALL SELECT 'rating', rating_id, restaurant_id, rating_value, rating_date FROM ratings
)
SELECT fact_kind, fact_id, restaurant_name, platform_name AS platform, fact_value, fact_time
FROM facts
JOIN restaurants r USING (restaurant_id)
JOIN platforms p ON p.platform_id = r.platform_id
