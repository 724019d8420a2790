SELECT concat_ws(',', if(grouping(platform_id) = 0, 'platform_id', NULL),
                      if(grouping(order_month) = 0, 'order_month', NULL),
                      if(grouping(delivery_type) = 0, 'delivery_type', NULL),
                      if(grouping(order_status) = 0, 'order_status', NULL)) AS grain,
       currency_code, platform_id, order_month, delivery_type, order_status,
       count(*) AS order_count,
       count(DISTINCT restaurant_id) AS restaurant_count,
       count(*) FILTER (discount_amount > 0) AS discounted_orders,
       sum(order_value)::DECIMAL(20, 2) AS total_value,
       sum(discount_amount)::DECIMAL(20, 2) AS total_discount,
       avg(basket_size) AS avg_basket_size
FROM (SELECT *, date_trunc('month', order_datetime)::DATE AS order_month FROM delivery_orders)
GROUP BY currency_code, CUBE (platform_id, order_month, delivery_type, order_status)
