SELECT customer_key AS customer_summary_key, customer_key,
       count(*) AS total_orders, sum(spent) AS total_spent,
       round(avg(spent)::DECIMAL(28, 8), 2) AS avg_order_value,
       min(purchase_date) AS first_purchase_date, max(purchase_date) AS last_purchase_date,
       (max(purchase_date) - min(purchase_date))::INT AS customer_lifetime_days,
       round(avg(rating)::DECIMAL(28, 8), 2) AS avg_review_score,
       count(*) > 1 AS is_repeat_customer
FROM (
    SELECT customer_key, order_id, purchase_date, rating, sum(item_value) AS spent
    FROM admitted_items GROUP BY ALL
)
GROUP BY customer_key
