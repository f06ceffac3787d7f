-- Revenue, order count and AOV per month for tenant 616 over all time.
SELECT strftime(order_ts, '%Y-%m') AS month,
       coalesce(sum(total), 0) AS revenue,
       count(total) AS orders,
       CASE WHEN count(total) > 0 THEN sum(total)::DOUBLE / count(total) END AS aov
FROM store_orders
WHERE tenant_id = 616 AND order_ts IS NOT NULL
GROUP BY 1
