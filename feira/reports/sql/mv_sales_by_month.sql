SELECT year(purchase_date)::INT AS year, month(purchase_date)::INT AS month,
       monthname(purchase_date) AS month_name,
       count(*) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
       coalesce(sum(items), 0)::BIGINT AS total_items_sold,
       coalesce(sum(prices), 0) AS total_items_revenue,
       coalesce(sum(freight), 0) AS total_freight_revenue,
       sum(order_value) AS total_revenue, avg(order_value) AS avg_order_value,
       avg(score) AS avg_review_score,
       count(*) FILTER (is_delayed) AS delayed_orders,
       round((100 * delayed_orders / total_orders)::DECIMAL(18, 10), 2) AS delayed_percentage
FROM sold_orders
GROUP BY 1, 2, 3
