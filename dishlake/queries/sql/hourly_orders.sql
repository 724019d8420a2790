SELECT hour(order_datetime)::INT AS order_hour,
       (row_number() OVER (ORDER BY order_hour))::INT AS place,
       count(*) AS order_count,
       avg(order_value) AS avg_value
FROM delivery_orders
WHERE order_datetime IS NOT NULL
GROUP BY order_hour
