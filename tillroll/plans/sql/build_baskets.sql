-- Pruned SKU sets per tenant 616 order over the twelve months to 2025-06-30.
WITH li AS (
  SELECT l.order_id, l.sku
  FROM store_order_lines l JOIN store_orders o ON l.order_id = o.order_id
  WHERE l.tenant_id = 616 AND o.tenant_id = 616 AND o.order_ts >= TIMESTAMP '2024-06-30' AND o.order_ts < TIMESTAMP '2025-07-01'
    AND l.sku IS NOT NULL AND NOT regexp_matches(l.sku, '^[Nn][Oo][Ss][Kk][Uu]')
), n AS (SELECT count(DISTINCT order_id) AS n FROM li),
kept AS (SELECT sku FROM li GROUP BY sku HAVING count(*) >= (SELECT greatest(1, n // 100) FROM n)),
b AS (SELECT order_id, list_sort(list_distinct(list(sku))) AS items FROM li WHERE sku IN (SELECT sku FROM kept) GROUP BY 1)
SELECT order_id, items FROM b
