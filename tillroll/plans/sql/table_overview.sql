-- Row count and ordered columns of the orders and order-lines tables.
SELECT c.table_name, c.ordinal_position::INT AS position, c.column_name,
       CASE c.table_name WHEN 'store_orders' THEN (SELECT count(*) FROM store_orders)
                         ELSE (SELECT count(*) FROM store_order_lines) END AS row_count
FROM information_schema.columns c
WHERE c.table_name IN ('store_orders', 'store_order_lines')
