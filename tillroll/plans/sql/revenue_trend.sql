-- Monthly revenue growth for tenant 616, months with a defined growth only.
WITH m AS (
  SELECT strftime(order_ts, '%Y-%m') AS month, coalesce(sum(total), 0) AS revenue
  FROM store_orders WHERE tenant_id = 616 AND order_ts >= TIMESTAMP '2024-06-30' AND order_ts < TIMESTAMP '2025-07-01' GROUP BY 1
), g AS (SELECT month, revenue, lag(revenue) OVER (ORDER BY month) AS prev FROM m)
SELECT month, revenue, (revenue::DOUBLE / prev::DOUBLE - 1) * 100 AS growth_pct
FROM g WHERE prev IS NOT NULL AND prev <> 0
