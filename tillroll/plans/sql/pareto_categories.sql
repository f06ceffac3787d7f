-- Tenant 616 categories whose running revenue stays within 80% of the total (twelve months).
WITH r AS (SELECT l.category AS entity, coalesce(sum(l.total), 0) AS revenue FROM store_order_lines l JOIN store_orders o ON l.order_id = o.order_id
  WHERE l.tenant_id = 616 AND o.tenant_id = 616 AND o.order_ts >= TIMESTAMP '2024-06-30' AND o.order_ts < TIMESTAMP '2025-07-01'
    AND l.sku IS NOT NULL AND NOT regexp_matches(l.sku, '^[Nn][Oo][Ss][Kk][Uu]') AND l.category IS NOT NULL GROUP BY 1),
c AS (SELECT entity, revenue, sum(revenue) OVER (ORDER BY revenue DESC, entity ROWS UNBOUNDED PRECEDING) AS cum,
             sum(revenue) OVER () AS total FROM r)
SELECT entity, revenue FROM c WHERE cum <= 0.8 * total
