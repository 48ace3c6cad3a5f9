SELECT product_category_name_english, num_orders AS orders_count, total_revenue, avg_rating
FROM category_metrics
