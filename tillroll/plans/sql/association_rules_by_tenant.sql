-- The ten strongest rules of every tenant over the twelve months to 2025-06-30, mined per tenant.
WITH RECURSIVE li AS (
  SELECT l.tenant_id, l.order_id, l.sku
  FROM store_order_lines l JOIN store_orders o ON l.order_id = o.order_id
  WHERE l.tenant_id = o.tenant_id AND o.order_ts >= TIMESTAMP '2024-06-30' AND o.order_ts < TIMESTAMP '2025-07-01'
    AND l.sku IS NOT NULL AND NOT regexp_matches(l.sku, '^[Nn][Oo][Ss][Kk][Uu]')
), n AS (SELECT tenant_id, count(DISTINCT order_id) AS n FROM li GROUP BY 1),
kept AS (
  SELECT li.tenant_id, sku FROM li JOIN n USING (tenant_id)
  GROUP BY li.tenant_id, sku, n.n HAVING count(*) >= greatest(1, n.n // 100)
),
b AS (
  SELECT li.tenant_id, order_id, list_sort(list_distinct(list(li.sku))) AS items
  FROM li JOIN kept ON li.tenant_id = kept.tenant_id AND li.sku = kept.sku GROUP BY 1, 2
),
e AS (SELECT tenant_id, order_id, unnest(items) AS item FROM b),
sets AS (
  SELECT tenant_id, order_id, [item] AS items, item AS last FROM e
  UNION ALL
  SELECT s.tenant_id, s.order_id, list_append(s.items, e.item), e.item
  FROM sets s JOIN e ON s.tenant_id = e.tenant_id AND s.order_id = e.order_id AND e.item > s.last
), nb AS (SELECT tenant_id, count(*) AS nb FROM b GROUP BY 1),
fi AS (
  SELECT sets.tenant_id, items, count(*) AS freq, any_value(nb.nb) AS nb
  FROM sets JOIN nb ON sets.tenant_id = nb.tenant_id
  GROUP BY sets.tenant_id, items, nb.nb HAVING count(*) >= (nb.nb + 99) // 100
), splits AS (
  SELECT tenant_id, items, freq, nb,
         list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS antecedents,
         list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 0) AS consequents
  FROM (SELECT tenant_id, items, freq, nb, unnest(range(1, (1 << len(items)) - 1)) AS m FROM fi WHERE len(items) >= 2)
), rules AS (
  SELECT s.tenant_id, s.antecedents, s.consequents,
         s.freq::DOUBLE / s.nb AS support, s.freq::DOUBLE / a.freq AS confidence,
         s.freq::DOUBLE * s.nb / (a.freq::DOUBLE * c.freq) AS lift
  FROM splits s
  JOIN fi a ON a.tenant_id = s.tenant_id AND a.items = s.antecedents
  JOIN fi c ON c.tenant_id = s.tenant_id AND c.items = s.consequents
  WHERE s.freq::HUGEINT * s.nb * 5 >= 6::HUGEINT * a.freq * c.freq
), k AS (
  SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY lift DESC, antecedents, consequents) AS rn FROM rules
)
SELECT tenant_id, antecedents, consequents, support, confidence, lift FROM k WHERE rn <= 10
