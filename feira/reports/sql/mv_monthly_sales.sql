SELECT year, month, month_name, num_orders AS total_orders, total_revenue, avg_order_value
FROM sales_by_year_month
