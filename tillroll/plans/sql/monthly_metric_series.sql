-- The monthly AOV trend of tenant 616 as one row per month and metric.
WITH m AS (
  SELECT strftime(order_ts, '%Y-%m') AS month, coalesce(sum(total), 0) AS revenue, count(total) AS orders,
         CASE WHEN count(total) > 0 THEN sum(total)::DOUBLE / count(total) END AS aov
  FROM store_orders WHERE tenant_id = 616 AND order_ts >= TIMESTAMP '2024-06-30' AND order_ts < TIMESTAMP '2025-07-01' GROUP BY 1
)
SELECT month AS label, 'revenue' AS series, revenue::DOUBLE AS value FROM m
UNION ALL SELECT month, 'orders', orders::DOUBLE FROM m
UNION ALL SELECT month, 'aov', aov FROM m
