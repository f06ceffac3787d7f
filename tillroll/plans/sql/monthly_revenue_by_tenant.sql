-- Revenue, order count and AOV per tenant and month over all time.
SELECT tenant_id, strftime(order_ts, '%Y-%m') AS month,
       coalesce(sum(total), 0) AS revenue,
       count(total) AS orders,
       CASE WHEN count(total) > 0 THEN sum(total)::DOUBLE / count(total) END AS aov
FROM store_orders
WHERE order_ts IS NOT NULL
GROUP BY 1, 2
