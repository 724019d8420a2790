SELECT if(year(order_datetime) IN (2024, 2025, 2026),
          'orders_' || year(order_datetime), 'orders_default') AS partition_name,
       platform_id,
       count(*) AS order_count,
       sum(order_value)::DECIMAL(20, 2) AS total_value,
       min(order_datetime) AS first_order_at,
       max(order_datetime) AS last_order_at
FROM delivery_orders
GROUP BY ALL
