SELECT customer_region AS region, total_orders AS orders, total_revenue AS revenue, avg_review_score
FROM mv_sales_by_region
