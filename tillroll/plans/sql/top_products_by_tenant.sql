-- The five top SKUs of every tenant over the twelve months to 2025-06-30.
WITH r AS (
  SELECT l.tenant_id, l.sku, coalesce(sum(l.total), 0) AS revenue
  FROM store_order_lines l JOIN store_orders o ON l.order_id = o.order_id
  WHERE l.tenant_id = o.tenant_id AND o.order_ts >= TIMESTAMP '2024-06-30' AND o.order_ts < TIMESTAMP '2025-07-01'
    AND l.sku IS NOT NULL AND NOT regexp_matches(l.sku, '^[Nn][Oo][Ss][Kk][Uu]')
  GROUP BY 1, 2
), k AS (SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY revenue DESC, sku) AS rank FROM r)
SELECT tenant_id, rank::INT AS rank, sku, revenue FROM k WHERE rank <= 5
