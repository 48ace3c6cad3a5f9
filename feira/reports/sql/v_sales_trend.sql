SELECT year, (month + 2) // 3 AS quarter, month, month_name, num_orders AS total_orders,
       total_revenue, avg_order_value,
       product_revenue AS total_product_value, freight_revenue AS total_freight_value
FROM sales_by_year_month
