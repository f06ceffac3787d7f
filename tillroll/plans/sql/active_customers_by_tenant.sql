-- Different customers of every tenant in the twelve months to June 2025.
SELECT tenant_id, count(DISTINCT user_id) AS customers FROM store_orders
WHERE order_ts >= TIMESTAMP '2024-07-01' AND order_ts < TIMESTAMP '2025-07-01' AND user_id IS NOT NULL GROUP BY 1
