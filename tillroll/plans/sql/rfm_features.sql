-- Recency (whole days to the snapshot), frequency, monetary value and AOV per tenant 616 customer.
WITH f AS (
  SELECT user_id,
         ((epoch_us((SELECT max(order_ts) FROM store_orders WHERE tenant_id = 616 AND order_ts IS NOT NULL))
           - epoch_us(max(order_ts))) // 86400000000)::BIGINT AS recency,
         count(*) AS frequency, coalesce(sum(total), 0) AS monetary,
         coalesce(sum(total), 0)::DOUBLE / count(*) AS aov
  FROM store_orders WHERE tenant_id = 616 AND order_ts IS NOT NULL AND user_id IS NOT NULL
  GROUP BY 1
)
SELECT * FROM f
