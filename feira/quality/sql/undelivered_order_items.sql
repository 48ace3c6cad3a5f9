SELECT order_id, order_item_id, purchase_date_key, delivery_date_key
FROM fct_order_items
WHERE delivery_date_key IS NULL
ORDER BY order_id, order_item_id
LIMIT 100
