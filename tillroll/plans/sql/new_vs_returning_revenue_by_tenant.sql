-- Monthly new, returning and guest revenue of every tenant over the twelve months to 2025-06-30.
WITH o AS (SELECT tenant_id, user_id, strftime(order_ts, '%Y-%m') AS month, total FROM store_orders WHERE order_ts >= TIMESTAMP '2024-06-30' AND order_ts < TIMESTAMP '2025-07-01'),
f AS (SELECT tenant_id, user_id, min(month) AS first_month FROM o WHERE user_id IS NOT NULL GROUP BY 1, 2)
SELECT o.tenant_id, o.month,
       coalesce(sum(total) FILTER (WHERE o.user_id IS NOT NULL AND o.month = f.first_month), 0) AS new_revenue,
       coalesce(sum(total) FILTER (WHERE o.user_id IS NOT NULL AND o.month > f.first_month), 0) AS returning_revenue,
       coalesce(sum(total) FILTER (WHERE o.user_id IS NULL), 0) AS guest_revenue
FROM o LEFT JOIN f ON o.tenant_id = f.tenant_id AND o.user_id = f.user_id
GROUP BY 1, 2
