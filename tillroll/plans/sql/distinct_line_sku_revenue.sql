-- Lines, units and revenue per line tenant and SKU over distinct order_item_ids.
WITH d AS (SELECT DISTINCT * FROM store_order_lines)
SELECT tenant_id, sku, count(*) AS lines, coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(total), 0) AS revenue
FROM d WHERE sku IS NOT NULL GROUP BY 1, 2
