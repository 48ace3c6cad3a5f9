SELECT * REPLACE (lower(payment_type) AS payment_type)
FROM raw_order_payments
WHERE payment_value >= 0 AND payment_installments > 0
