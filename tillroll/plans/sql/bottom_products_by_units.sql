-- Tenant 616's ten slowest (SKU, name) products by twelve-month units.
SELECT l.sku || ' (' || l.product_name || ')' AS label, l.sku, l.product_name,
       coalesce(sum(l.total), 0) AS revenue, coalesce(sum(l.quantity), 0)::BIGINT AS units
FROM store_order_lines l JOIN store_orders o ON l.order_id = o.order_id
  WHERE l.tenant_id = 616 AND o.tenant_id = 616 AND o.order_ts >= TIMESTAMP '2024-06-30' AND o.order_ts < TIMESTAMP '2025-07-01'
    AND l.sku IS NOT NULL AND NOT regexp_matches(l.sku, '^[Nn][Oo][Ss][Kk][Uu]') AND l.product_name IS NOT NULL
GROUP BY 2, 3 ORDER BY units ASC, label LIMIT 10
