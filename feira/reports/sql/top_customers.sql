SELECT customer_unique_id, customer_city, customer_state, customer_region,
       count(DISTINCT order_id) AS num_orders, sum(item_value) AS total_spent,
       round(avg(item_value)::DECIMAL(28, 8), 2) AS avg_order_value,
       round(avg(rating)::DECIMAL(18, 10), 2) AS avg_rating,
       min(purchase_date) AS first_purchase, max(purchase_date) AS last_purchase,
       (last_purchase - first_purchase)::INT AS customer_lifetime_days
FROM admitted_items
GROUP BY 1, 2, 3, 4
ORDER BY total_spent DESC, 1, 2 NULLS LAST, 3 NULLS LAST
LIMIT 20
