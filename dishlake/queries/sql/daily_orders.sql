SELECT order_datetime::DATE AS order_date,
       (row_number() OVER (ORDER BY order_date DESC))::INT AS place,
       count(*) AS order_count,
       avg(order_value) AS avg_value,
       sum(order_value)::DECIMAL(20, 2) AS total_value
FROM delivery_orders
WHERE order_datetime IS NOT NULL
GROUP BY order_date
QUALIFY place <= 10
