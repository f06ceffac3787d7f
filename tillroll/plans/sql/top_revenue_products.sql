-- The five SKUs of tenant 616 with the highest line revenue over the twelve months to 2025-06-30.
SELECT l.sku, coalesce(sum(l.total), 0) AS revenue
FROM store_order_lines l JOIN store_orders o ON l.order_id = o.order_id
  WHERE l.tenant_id = 616 AND o.tenant_id = 616 AND o.order_ts >= TIMESTAMP '2024-06-30' AND o.order_ts < TIMESTAMP '2025-07-01'
    AND l.sku IS NOT NULL AND NOT regexp_matches(l.sku, '^[Nn][Oo][Ss][Kk][Uu]')
GROUP BY 1 ORDER BY revenue DESC, sku LIMIT 5
