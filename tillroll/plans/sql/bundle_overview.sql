-- Tenant 616's frequent itemsets and top ten rules in one tagged table.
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
), splits AS (
  SELECT items, freq, m,
         list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS antecedents,
         list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 0) AS consequents
  FROM (SELECT items, freq, unnest(range(1, (1 << len(items)) - 1)) AS m FROM fi WHERE len(items) >= 2)
), rules AS (
  SELECT s.antecedents, s.consequents, s.items,
         s.freq::DOUBLE / (SELECT nb FROM nb) AS support, s.freq::DOUBLE / a.freq AS confidence,
         s.freq::DOUBLE * (SELECT nb FROM nb) / (a.freq::DOUBLE * c.freq) AS lift,
         s.freq::HUGEINT * (SELECT nb FROM nb) * 5 >= 6::HUGEINT * a.freq * c.freq AS strong
  FROM splits s JOIN fi a ON a.items = s.antecedents JOIN fi c ON c.items = s.consequents
),
top AS (SELECT * FROM rules WHERE strong ORDER BY lift DESC, antecedents, consequents LIMIT 10)
SELECT 'itemset' AS kind, items, NULL::VARCHAR[] AS antecedents, NULL::VARCHAR[] AS consequents, support,
       NULL::DOUBLE AS confidence, NULL::DOUBLE AS lift FROM fi
UNION ALL
SELECT 'rule', items, antecedents, consequents, support, confidence, lift FROM top
