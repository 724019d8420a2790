SELECT table_name, platform_id, fact_time::DATE AS fact_date,
       count(*) AS row_count,
       count(DISTINCT restaurant_id) AS restaurant_count,
       min(fact_id) AS first_id,
       max(fact_id) AS last_id,
       sum(fact_value)::DECIMAL(20, 2) AS value_sum
FROM (
    SELECT 'delivery_orders', platform_id, restaurant_id, order_id, order_datetime, order_value
    FROM delivery_orders
    UNION ALL
    SELECT 'ratings', platform_id, restaurant_id, rating_id, rating_date, rating_value
    FROM ratings
) facts (table_name, platform_id, restaurant_id, fact_id, fact_time, fact_value)
GROUP BY ALL
