SELECT restaurant_id, restaurant_name, platform_id, external_id
FROM restaurants
SEMI JOIN delivery_orders USING (restaurant_id)
