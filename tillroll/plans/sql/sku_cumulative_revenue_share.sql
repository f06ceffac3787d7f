-- Every tenant 616 SKU ranked by twelve-month revenue with running revenue and share.
WITH r AS (SELECT l.sku, coalesce(sum(l.total), 0) AS revenue FROM store_order_lines l JOIN store_orders o ON l.order_id = o.order_id
  WHERE l.tenant_id = 616 AND o.tenant_id = 616 AND o.order_ts >= TIMESTAMP '2024-06-30' AND o.order_ts < TIMESTAMP '2025-07-01'
    AND l.sku IS NOT NULL AND NOT regexp_matches(l.sku, '^[Nn][Oo][Ss][Kk][Uu]') GROUP BY 1),
c AS (SELECT sku, row_number() OVER (ORDER BY revenue DESC, sku) AS rank, revenue,
             sum(revenue) OVER (ORDER BY revenue DESC, sku ROWS UNBOUNDED PRECEDING) AS cumulative_revenue,
             sum(revenue) OVER () AS total FROM r)
SELECT sku, rank, revenue, cumulative_revenue,
       CASE WHEN total <> 0 THEN cumulative_revenue::DOUBLE / total::DOUBLE END AS cumulative_share FROM c
