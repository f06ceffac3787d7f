-- Compound annual growth of tenant 616's monthly revenue across the period.
WITH m AS (
  SELECT strftime(order_ts, '%Y-%m') AS month, coalesce(sum(total), 0) AS revenue
  FROM store_orders WHERE tenant_id = 616 AND order_ts >= TIMESTAMP '2024-06-30' AND order_ts < TIMESTAMP '2025-07-01' GROUP BY 1
), e AS (
  SELECT arg_min(revenue, month) AS first, arg_max(revenue, month) AS last,
         (substr(max(month), 1, 4)::INT * 12 + substr(max(month), 6, 2)::INT)
       - (substr(min(month), 1, 4)::INT * 12 + substr(min(month), 6, 2)::INT) AS apart
  FROM m HAVING count(*) > 0
), v AS (
  SELECT CASE WHEN first > 0 AND apart > 0
              THEN (pow(last::DOUBLE / first::DOUBLE, 1.0 / (apart / 12.0)) - 1) * 100 ELSE 0.0 END AS cagr_pct
  FROM e
)
SELECT CASE WHEN isnan(cagr_pct) OR isinf(cagr_pct) THEN NULL ELSE cagr_pct END AS cagr_pct FROM v
