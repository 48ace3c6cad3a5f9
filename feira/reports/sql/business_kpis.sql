SELECT count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_unique_id) AS total_unique_customers,
       count(DISTINCT product_id) AS total_products_sold,
       count(DISTINCT seller_id) AS total_sellers,
       sum(item_value) AS total_revenue,
       round(avg(item_value)::DECIMAL(28, 8), 2) AS avg_order_value,
       round(avg(price)::DECIMAL(28, 8), 2) AS avg_product_price,
       round(avg(freight_value)::DECIMAL(28, 8), 2) AS avg_freight,
       round(avg(rating)::DECIMAL(18, 10), 2) AS avg_rating,
       round(avg(delivery_time_days)::DECIMAL(28, 10), 2) AS avg_delivery_days,
       count(*) FILTER (is_delayed) AS delayed_orders,
       round(avg(100 * is_delayed::INT)::DECIMAL(18, 10), 2) AS pct_delayed,
       count(*) FILTER (order_status = 'canceled') AS cancelled_orders,
       round(avg(if(order_status = 'canceled', 100, 0))::DECIMAL(18, 10), 2) AS pct_cancelled
FROM admitted_items
