-- One row per order_item_id: re-sent lines are exact copies.
SELECT DISTINCT * FROM store_order_lines
