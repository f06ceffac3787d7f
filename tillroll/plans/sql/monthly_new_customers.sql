-- Customers of tenant 616 by month of their first order inside the period.
WITH o AS (SELECT user_id, order_ts FROM store_orders WHERE tenant_id = 616 AND order_ts >= TIMESTAMP '2024-06-30' AND order_ts < TIMESTAMP '2025-07-01'),
months AS (SELECT DISTINCT strftime(order_ts, '%Y-%m') AS month FROM o),
firsts AS (SELECT strftime(min(order_ts), '%Y-%m') AS month FROM o WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT months.month, count(firsts.month) AS new_customers
FROM months LEFT JOIN firsts ON months.month = firsts.month
GROUP BY 1
