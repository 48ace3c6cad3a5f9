-- The persons that the churn forecast scores, and what became of them.
SELECT customer_unique_id,
       count(*) FILTER (purchase_date < DATE '2018-07-01') AS prior_orders,
       NOT bool_or(purchase_date - DATE '2018-07-01' BETWEEN 0 AND 179) AS churned
FROM sold_orders
GROUP BY 1
HAVING prior_orders > 0
