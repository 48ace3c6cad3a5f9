-- The orders that count as sales.
SELECT * FROM admitted_orders WHERE order_status NOT IN ('canceled', 'unavailable')
