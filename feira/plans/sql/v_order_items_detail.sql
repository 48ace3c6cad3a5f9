SELECT item.line_no, order_id, order_item_id, product_id, product_category_name, seller_id,
       price, freight_value, price + freight_value AS total_value
FROM raw_order_items AS item
JOIN first_products USING (product_id)
