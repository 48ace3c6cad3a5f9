WITH versions AS (
    SELECT 'customer' AS kind, customer_id AS id, valid_from, is_current, customer_state AS shown
    FROM dim_customers_history
    UNION ALL
    SELECT 'product', product_id, valid_from, is_current, product_category_name_english
    FROM dim_products_history
    UNION ALL
    SELECT 'seller', seller_id, valid_from, is_current, seller_state FROM dim_sellers_history
),
reaching_back AS (
    SELECT *, if(valid_from = min(valid_from) OVER (PARTITION BY kind, id),
                 TIMESTAMP '0001-01-01', valid_from) AS since
    FROM versions
),
sales AS (
    SELECT order_id, order_item_id, customer_id, product_id, seller_id, item_value,
           order_purchase_timestamp AS bought
    FROM admitted_items
)
SELECT order_id, order_item_id,
       customer_id, c.valid_from AS customer_valid_from, c.is_current AS customer_is_current,
       c.shown AS customer_state,
       product_id, p.valid_from AS product_valid_from, p.is_current AS product_is_current,
       p.shown AS category,
       seller_id, s.valid_from AS seller_valid_from, s.is_current AS seller_is_current,
       s.shown AS seller_state,
       item_value AS total_order_value
FROM sales
ASOF JOIN (FROM reaching_back WHERE kind = 'customer') c ON customer_id = c.id AND bought >= c.since
ASOF JOIN (FROM reaching_back WHERE kind = 'product') p ON product_id = p.id AND bought >= p.since
ASOF JOIN (FROM reaching_back WHERE kind = 'seller') s ON seller_id = s.id AND bought >= s.since
