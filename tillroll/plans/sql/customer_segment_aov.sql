-- Mean customer AOV per RFM value segment of tenant 616; no rows without customers.
WITH f AS (
  SELECT user_id,
         ((epoch_us((SELECT max(order_ts) FROM store_orders WHERE tenant_id = 616 AND order_ts IS NOT NULL))
           - epoch_us(max(order_ts))) // 86400000000)::BIGINT AS recency,
         count(*) AS frequency, coalesce(sum(total), 0) AS monetary,
         coalesce(sum(total), 0)::DOUBLE / count(*) AS aov
  FROM store_orders WHERE tenant_id = 616 AND order_ts IS NOT NULL AND user_id IS NOT NULL
  GROUP BY 1
),
q AS (
  SELECT quantile_cont(recency::DOUBLE, [0, 0.2, 0.4, 0.6, 0.8, 1]) AS er,
         quantile_cont(frequency::DOUBLE, [0, 0.2, 0.4, 0.6, 0.8, 1]) AS ef,
         quantile_cont(monetary::DOUBLE, [0, 0.2, 0.4, 0.6, 0.8, 1]) AS em FROM f
), sc AS (
  SELECT f.*,
         (greatest(1, len(list_distinct(er)) - 1) + 1
          - greatest(1, len(list_filter(list_distinct(er), lambda e: e < recency))))::INT AS r_score,
         greatest(1, len(list_filter(list_distinct(ef), lambda e: e < frequency)))::INT AS f_score,
         greatest(1, len(list_filter(list_distinct(em), lambda e: e < monetary::DOUBLE)))::INT AS m_score
  FROM f, q
), t AS (SELECT *, (r_score + f_score + m_score)::INT AS rfm_total FROM sc),
te AS (SELECT quantile_cont(rfm_total::DOUBLE, [1/3, 2/3]) AS te FROM t),
s AS (
  SELECT t.*, CASE WHEN rfm_total <= te[1] THEN 'Low Value' WHEN rfm_total <= te[2] THEN 'Mid Value'
                   ELSE 'High Value' END AS segment
  FROM t, te
), labels AS (SELECT * FROM (VALUES ('High Value', 0), ('Mid Value', 1), ('Low Value', 2)) v(segment, ord))
SELECT labels.segment, coalesce(avg(s.aov), 0.0) AS avg_aov
FROM labels LEFT JOIN s ON s.segment = labels.segment
WHERE (SELECT count(*) FROM f) > 0
GROUP BY labels.segment, labels.ord ORDER BY labels.ord
