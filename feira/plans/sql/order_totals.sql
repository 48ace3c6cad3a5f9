-- What the usable items, payments and reviews of each order id add up to.
SELECT *
FROM (
    SELECT order_id, count(*) AS items, sum(price) AS prices, sum(freight_value) AS freight,
           first(product_id ORDER BY line_no) AS first_product,
           first(seller_id ORDER BY line_no) AS first_seller
    FROM clean_order_items GROUP BY ALL
)
FULL JOIN (
    SELECT order_id, sum(payment_value) AS paid, max(payment_installments) AS instalments,
           first(payment_type ORDER BY line_no) AS payment_type
    FROM clean_order_payments GROUP BY ALL
) USING (order_id)
FULL JOIN (
    SELECT order_id, avg(review_score)::DECIMAL(18, 8) AS mean_score
    FROM clean_order_reviews GROUP BY ALL
) USING (order_id)
