SELECT CASE WHEN bought > 5 THEN '6+ ordenes'
            WHEN bought > 2 THEN '3-5 ordenes'
            WHEN bought > 1 THEN '2 ordenes'
            ELSE '1 orden' END AS customer_segment,
       count(*) AS customer_count, sum(spent) AS total_revenue, avg(spent) AS avg_customer_value,
       avg(spent / bought) AS avg_order_value, avg(points / bought) AS avg_review_score
FROM (
    SELECT count(*) AS bought, sum(order_value) AS spent, sum(score) AS points
    FROM sold_orders GROUP BY customer_id
)
GROUP BY 1
