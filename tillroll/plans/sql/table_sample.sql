-- The ten orders with the smallest order ids.
SELECT * FROM store_orders ORDER BY order_id LIMIT 10
