-- Month-on-month change in tenant 616's mean recorded items per order, NULL means carried forward.
WITH m AS (
  SELECT strftime(order_ts, '%Y-%m') AS month, avg(items_count)::DOUBLE AS avg_items
  FROM store_orders WHERE tenant_id = 616 AND order_ts IS NOT NULL GROUP BY 1
), f AS (
  SELECT month, avg_items,
         last_value(avg_items IGNORE NULLS) OVER (ORDER BY month ROWS UNBOUNDED PRECEDING) AS a,
         row_number() OVER (ORDER BY month) AS i
  FROM m
), p AS (SELECT *, lag(a) OVER (ORDER BY month) AS prev FROM f)
SELECT month, avg_items,
       CASE WHEN i = 1 THEN 0.0
            WHEN a IS NULL OR prev IS NULL THEN NULL
            WHEN prev <> 0 THEN (a / prev - 1) * 100
            WHEN a = 0 THEN 0.0 END AS change_pct
FROM p
