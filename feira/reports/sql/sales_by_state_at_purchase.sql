WITH addresses AS (
    SELECT *, valid_from = min(valid_from) OVER (PARTITION BY customer_id) AS is_first
    FROM dim_customers_history
)
SELECT at_purchase.customer_state, at_purchase.customer_region,
       count(*) AS total_orders, sum(order_value) AS total_revenue,
       count(*) FILTER (NOT at_purchase.is_current) AS orders_on_expired_version,
       count(*) FILTER (at_purchase.customer_state IS DISTINCT FROM today.customer_state)
           AS orders_moved_away
FROM sold_orders
JOIN addresses AS at_purchase USING (customer_id)
JOIN addresses AS today USING (customer_id)
WHERE today.is_current
  AND (at_purchase.is_first OR at_purchase.valid_from <= order_purchase_timestamp)
  AND (at_purchase.is_current OR at_purchase.valid_to > order_purchase_timestamp)
GROUP BY ALL
