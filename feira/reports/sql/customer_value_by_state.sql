SELECT customer_state, customer_region,
       count(DISTINCT customer_unique_id) AS num_unique_customers,
       count(DISTINCT order_id) AS num_orders,
       sum(item_value) AS total_revenue, avg(item_value) AS avg_order_value,
       total_revenue / num_unique_customers AS revenue_per_customer
FROM admitted_items
GROUP BY 1, 2
