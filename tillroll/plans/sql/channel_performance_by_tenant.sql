-- Orders with a total and their revenue per tenant and channel, all time.
SELECT tenant_id, channel, count(total) AS orders, coalesce(sum(total), 0) AS revenue
FROM store_orders
WHERE channel IS NOT NULL
GROUP BY 1, 2
