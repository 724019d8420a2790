WITH months AS (
    SELECT restaurant_id, date_trunc('month', order_datetime)::DATE AS order_month,
           count(*) AS order_count,
           count(*) FILTER (order_status SIMILAR TO '(REJECTED|CANCELLED).*') AS failed_orders,
           coalesce(sum(order_value), 0)::DECIMAL(20, 2) AS total_revenue
    FROM delivery_orders
    WHERE order_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT this.*,
       earlier.total_revenue AS previous_revenue,
       this.total_revenue / nullif(earlier.total_revenue, 0) AS revenue_ratio
FROM months this
LEFT JOIN months earlier
       ON earlier.restaurant_id = this.restaurant_id
      AND earlier.order_month = this.order_month - INTERVAL 1 MONTH
