SELECT order_id, order_item_id, item_value AS total_order_value,
       CASE WHEN order_item_id < max(order_item_id) OVER own THEN portion
            ELSE paid - sum(portion) OVER own + portion END AS payment_value
FROM (
    SELECT *,
           (100 * paid)::HUGEINT * (100 * item_value)::HUGEINT
               // greatest((100 * sum(item_value) OVER (PARTITION BY order_id))::HUGEINT, 1)
               * 0.01 AS portion
    FROM admitted_items
)
WINDOW own AS (PARTITION BY order_id)
