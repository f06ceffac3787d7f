-- Every SKU set in at least 1% of tenant 616's pruned baskets (brute-force subset enumeration).
WITH RECURSIVE li AS (
  SELECT l.order_id, l.sku
  FROM store_order_lines l JOIN store_orders o ON l.order_id = o.order_id
  WHERE l.tenant_id = 616 AND o.tenant_id = 616 AND o.order_ts >= TIMESTAMP '2024-06-30' AND o.order_ts < TIMESTAMP '2025-07-01'
    AND l.sku IS NOT NULL AND NOT regexp_matches(l.sku, '^[Nn][Oo][Ss][Kk][Uu]')
), n AS (SELECT count(DISTINCT order_id) AS n FROM li),
kept AS (SELECT sku FROM li GROUP BY sku HAVING count(*) >= (SELECT greatest(1, n // 100) FROM n)),
b AS (SELECT order_id, list_sort(list_distinct(list(sku))) AS items FROM li WHERE sku IN (SELECT sku FROM kept) GROUP BY 1), e AS (SELECT order_id, unnest(items) AS item FROM b),
sets AS (
  SELECT order_id, [item] AS items, item AS last FROM e
  UNION ALL
  SELECT s.order_id, list_append(s.items, e.item), e.item FROM sets s JOIN e ON s.order_id = e.order_id AND e.item > s.last
), nb AS (SELECT count(*) AS nb FROM b),
fi AS (
  SELECT items, count(*) AS freq, count(*)::DOUBLE / (SELECT nb FROM nb) AS support
  FROM sets GROUP BY items HAVING count(*) >= (SELECT (nb + 99) // 100 FROM nb)
)
SELECT items, freq, support FROM fi
