SELECT product_category_name_english, num_orders, num_items_sold AS num_items, total_revenue,
       avg_price, avg_rating
FROM category_metrics
ORDER BY total_revenue DESC, 1
LIMIT 10
