-- What the segments are learned from.
SELECT customer_unique_id,
       ((SELECT max(purchase_date) FROM sold_orders) - max(purchase_date))::INT AS recency_days,
       count(*) AS frequency, sum(order_value) AS monetary
FROM sold_orders
GROUP BY 1
