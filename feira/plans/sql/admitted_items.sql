-- The rows of the item fact, each with its order, customer, product and seller.
SELECT *, price + freight_value AS item_value, round(mean_score)::INT AS rating
FROM (
    SELECT * RENAME (line_no AS item_line) FROM clean_order_items
    QUALIFY line_no = min(line_no) OVER (PARTITION BY order_id, order_item_id)
)
JOIN admitted_orders USING (order_id)
JOIN dim_products USING (product_id)
JOIN dim_sellers USING (seller_id)
