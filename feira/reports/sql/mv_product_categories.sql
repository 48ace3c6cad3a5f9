SELECT product_category_name_english AS category, count(DISTINCT product_id) AS unique_products,
       count(*) AS total_orders, sum(items)::BIGINT AS total_units_sold,
       sum(prices) AS total_revenue, avg(prices) AS avg_revenue_per_order,
       avg(score) AS avg_review_score,
       avg(product_weight_g) AS avg_product_weight, avg(product_volume_cm3) AS avg_product_volume
FROM sold_orders
JOIN dim_products ON product_id = first_product
GROUP BY 1
