-- AOV, ARPU and CLTV per month for tenant 616 over the twelve months to 2025-06-30.
WITH m AS (
  SELECT strftime(order_ts, '%Y-%m') AS month, coalesce(sum(total), 0) AS revenue,
         count(total) AS orders, count(DISTINCT user_id) AS users
  FROM store_orders WHERE tenant_id = 616 AND order_ts >= TIMESTAMP '2024-06-30' AND order_ts < TIMESTAMP '2025-07-01' GROUP BY 1
)
SELECT month, revenue, orders, users,
       CASE WHEN orders > 0 THEN revenue::DOUBLE / orders END AS aov,
       CASE WHEN users > 0 THEN revenue::DOUBLE / users END AS arpu,
       CASE WHEN orders > 0 AND users > 0 THEN (revenue::DOUBLE / orders) * (orders::DOUBLE / users) END AS cltv
FROM m
