SELECT avg(order_value) AS avg_order_value,
       count(order_value) AS total_orders,
       sum(order_value)::DECIMAL(20, 2) AS total_revenue
FROM delivery_orders
