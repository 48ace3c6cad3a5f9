SELECT order_id, order_item_id, purchase_date_key, delivery_date_key, price, freight_value,
       total_order_value, review_score, is_delayed, is_cancelled
FROM fct_order_items
