-- Z-scores (population deviation) of the RFM features of tenant 616 customers.
WITH f AS (
  SELECT user_id,
         ((epoch_us((SELECT max(order_ts) FROM store_orders WHERE tenant_id = 616 AND order_ts IS NOT NULL))
           - epoch_us(max(order_ts))) // 86400000000)::BIGINT AS recency,
         count(*) AS frequency, coalesce(sum(total), 0) AS monetary,
         coalesce(sum(total), 0)::DOUBLE / count(*) AS aov
  FROM store_orders WHERE tenant_id = 616 AND order_ts IS NOT NULL AND user_id IS NOT NULL
  GROUP BY 1
),
m AS (
  SELECT avg(recency::DOUBLE) AS mr, stddev_pop(recency::DOUBLE) AS sr, avg(frequency::DOUBLE) AS mf,
         stddev_pop(frequency::DOUBLE) AS sf, avg(monetary::DOUBLE) AS mm, stddev_pop(monetary::DOUBLE) AS sm,
         avg(aov) AS ma, stddev_pop(aov) AS sa FROM f
)
SELECT user_id,
       CASE WHEN sr > 0 THEN (recency - mr) / sr ELSE 0.0 END AS recency_z,
       CASE WHEN sf > 0 THEN (frequency - mf) / sf ELSE 0.0 END AS frequency_z,
       CASE WHEN sm > 0 THEN (monetary::DOUBLE - mm) / sm ELSE 0.0 END AS monetary_z,
       CASE WHEN sa > 0 THEN (aov - ma) / sa ELSE 0.0 END AS aov_z
FROM f, m
