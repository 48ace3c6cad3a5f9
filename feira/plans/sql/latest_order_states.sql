SELECT * EXCLUDE (received_at) FROM order_messages
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
UNION ALL BY NAME
SELECT * EXCLUDE (line_no) FROM clean_orders ANTI JOIN order_updates USING (order_id)
