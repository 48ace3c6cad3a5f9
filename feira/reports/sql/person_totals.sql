-- What each person bought over all their accounts.
SELECT customer_unique_id, count(DISTINCT order_id) AS bought, sum(item_value) AS spent,
       min(purchase_date) AS first_purchase, min(month(purchase_date)) AS lowest_month
FROM admitted_items
GROUP BY ALL
