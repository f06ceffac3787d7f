-- RFM segment counts and mean customer AOV for every tenant, each scored on its own.
WITH o AS (SELECT * FROM store_orders WHERE order_ts IS NOT NULL),
snap AS (SELECT tenant_id, max(order_ts) AS snap FROM o GROUP BY 1),
f AS (
  SELECT o.tenant_id, user_id, ((epoch_us(any_value(snap.snap)) - epoch_us(max(order_ts))) // 86400000000)::BIGINT AS recency,
         count(*) AS frequency, coalesce(sum(total), 0) AS monetary, coalesce(sum(total), 0)::DOUBLE / count(*) AS aov
  FROM o JOIN snap ON o.tenant_id = snap.tenant_id WHERE user_id IS NOT NULL GROUP BY 1, 2
), q AS (
  SELECT tenant_id, quantile_cont(recency::DOUBLE, [0, 0.2, 0.4, 0.6, 0.8, 1]) AS er,
         quantile_cont(frequency::DOUBLE, [0, 0.2, 0.4, 0.6, 0.8, 1]) AS ef,
         quantile_cont(monetary::DOUBLE, [0, 0.2, 0.4, 0.6, 0.8, 1]) AS em FROM f GROUP BY 1
), t AS (
  SELECT f.*,
         (greatest(1, len(list_distinct(er)) - 1) + 1 - greatest(1, len(list_filter(list_distinct(er), lambda e: e < recency))))
       + greatest(1, len(list_filter(list_distinct(ef), lambda e: e < frequency)))
       + greatest(1, len(list_filter(list_distinct(em), lambda e: e < monetary::DOUBLE))) AS rfm_total
  FROM f JOIN q ON f.tenant_id = q.tenant_id
), te AS (SELECT tenant_id, quantile_cont(rfm_total::DOUBLE, [1/3, 2/3]) AS te FROM t GROUP BY 1),
s AS (
  SELECT t.tenant_id, t.aov,
         CASE WHEN rfm_total <= te[1] THEN 'Low Value' WHEN rfm_total <= te[2] THEN 'Mid Value' ELSE 'High Value' END AS segment
  FROM t JOIN te ON t.tenant_id = te.tenant_id
), labels AS (
  SELECT tenant_id, segment, ord FROM (SELECT DISTINCT tenant_id FROM store_orders),
       (VALUES ('High Value', 0), ('Mid Value', 1), ('Low Value', 2)) v(segment, ord)
)
SELECT labels.tenant_id, labels.segment, count(s.aov) AS num_customers, coalesce(avg(s.aov), 0.0) AS avg_aov
FROM labels LEFT JOIN s ON s.tenant_id = labels.tenant_id AND s.segment = labels.segment
GROUP BY 1, 2, labels.ord ORDER BY 1, labels.ord
