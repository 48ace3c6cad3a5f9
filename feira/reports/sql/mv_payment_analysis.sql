SELECT payment_type, count(*) AS total_orders,
       sum(order_value) AS total_revenue, avg(order_value) AS avg_order_value,
       avg(coalesce(instalments, 1)) AS avg_installments, avg(score) AS avg_review_score,
       round((100 * count(*) / (SELECT count(*) FROM sold_orders))::DECIMAL(18, 10), 2)
           AS percentage_of_orders
FROM sold_orders
GROUP BY 1
