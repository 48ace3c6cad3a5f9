SELECT product_category_name_english AS category, count(*) AS orders, sum(order_value) AS revenue
FROM sold_orders
JOIN dim_products ON product_id = first_product
GROUP BY ALL
ORDER BY revenue DESC, category
LIMIT 5
