SELECT product_id, product_category_name_english AS category, product_size AS size_category,
       count(*) AS total_orders, sum(items)::BIGINT AS total_units_sold,
       sum(prices) AS total_revenue,
       avg(score) AS avg_review_score, avg(delivery_time_days) AS avg_delivery_days
FROM sold_orders
JOIN dim_products ON product_id = first_product
GROUP BY ALL
ORDER BY total_revenue DESC, product_id
LIMIT 1000
