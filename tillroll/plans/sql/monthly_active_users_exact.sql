-- Exact orders and distinct customers per tenant and month (the estimate's target).
SELECT tenant_id, strftime(order_ts, '%Y-%m') AS month, count(*) AS orders, count(DISTINCT user_id) AS active_users
FROM store_orders WHERE order_ts IS NOT NULL GROUP BY 1, 2
