-- The orders that the late-delivery forecast scores, and what became of them.
SELECT order_id, order_delivered_customer_date > order_estimated_delivery_date AS is_late
FROM admitted_orders
WHERE purchase_date >= DATE '2018-07-01'
