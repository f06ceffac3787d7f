-- New customers per tenant and month of each customer's earliest order over all time.
WITH f AS (
  SELECT tenant_id, strftime(min(order_ts), '%Y-%m') AS month
  FROM store_orders WHERE user_id IS NOT NULL AND order_ts IS NOT NULL
  GROUP BY tenant_id, user_id
)
SELECT tenant_id, month, count(*) AS new_customers FROM f GROUP BY 1, 2
