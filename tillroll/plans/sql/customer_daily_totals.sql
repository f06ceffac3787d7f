-- Orders and revenue of every tenant's customers per day; guests of a day share one row.
SELECT tenant_id, user_id, CAST(order_ts AS DATE) AS order_date, count(*) AS orders, count(total) AS orders_with_total,
       coalesce(sum(total), 0)::DECIMAL(28,2) AS revenue, max(order_ts) AS last_order_ts
FROM store_orders WHERE order_ts IS NOT NULL GROUP BY 1, 2, 3
