SELECT min(item_line) AS sales_monthly_key, product_key,
       year(purchase_date)::INT AS year, month(purchase_date)::INT AS month,
       count(*) AS total_quantity, sum(price) AS total_revenue, sum(freight_value) AS total_freight,
       round(avg(price)::DECIMAL(28, 8), 2) AS avg_price,
       count(DISTINCT order_id) AS num_orders
FROM admitted_items
GROUP BY ALL
