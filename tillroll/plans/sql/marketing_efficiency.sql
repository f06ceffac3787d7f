-- Monthly CAC, ROI, ROAS and LTV:CAC for tenant 616, costed from the marketing cost sheet.
WITH o AS (SELECT user_id, order_ts, total FROM store_orders WHERE tenant_id = 616 AND order_ts >= TIMESTAMP '2024-06-30' AND order_ts < TIMESTAMP '2025-07-01'),
k AS (
  SELECT strftime(order_ts, '%Y-%m') AS month, coalesce(sum(total), 0) AS revenue,
         count(total) AS orders, count(DISTINCT user_id) AS users FROM o GROUP BY 1
),
firsts AS (SELECT strftime(min(order_ts), '%Y-%m') AS month FROM o WHERE user_id IS NOT NULL GROUP BY user_id),
n AS (SELECT month, count(*) AS new_customers FROM firsts GROUP BY 1),
t AS (
  SELECT k.month, k.revenue::DOUBLE AS revenue,
         CASE WHEN orders > 0 AND users > 0 THEN (revenue::DOUBLE / orders) * (orders::DOUBLE / users) END AS cltv,
         coalesce(n.new_customers, 0) AS new_customers,
         coalesce(mc.marketing_cost, 0)::DECIMAL(18,2) AS cost
  FROM k LEFT JOIN n ON k.month = n.month LEFT JOIN marketing_cost mc ON mc.month = k.month
), c AS (SELECT *, CASE WHEN new_customers > 0 THEN cost::DOUBLE / new_customers ELSE 0.0 END AS cac FROM t)
SELECT month, cost, cac,
       CASE WHEN cost <> 0 THEN (revenue - cost::DOUBLE) / cost::DOUBLE * 100 ELSE 0.0 END AS roi_pct,
       CASE WHEN cost > 0 THEN revenue / cost::DOUBLE ELSE 0.0 END AS roas,
       CASE WHEN cac > 0 THEN cltv / cac ELSE 0.0 END AS ltv_cac
FROM c
