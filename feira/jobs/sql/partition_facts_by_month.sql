WITH sales AS (
    SELECT 'fct_orders' AS table_name, order_id, purchase_date, order_value AS amount
    FROM admitted_orders
    UNION ALL
    SELECT 'fct_order_items', order_id, purchase_date, item_value FROM admitted_items
)
SELECT table_name, year(purchase_date)::INT AS year, month(purchase_date)::INT AS month,
       count(*) AS row_count, count(DISTINCT order_id) AS total_orders, sum(amount) AS revenue,
       min(purchase_date) AS first_date, max(purchase_date) AS last_date,
       count(*) FILTER (is_in_range) AS range_rows,
       coalesce(sum(amount) FILTER (is_in_range), 0) AS range_revenue
FROM (SELECT *, purchase_date BETWEEN '2017-11-24' AND '2018-01-15' AS is_in_range FROM sales)
GROUP BY ALL
