-- Months until the customers won in a month had spent its marketing cost, all tenants together.
WITH o AS (
  SELECT tenant_id, user_id, date_trunc('month', order_ts) AS m, coalesce(total, 0) AS total
  FROM store_orders WHERE user_id IS NOT NULL AND order_ts IS NOT NULL
), w AS (SELECT *, min(m) OVER (PARTITION BY tenant_id, user_id) AS won FROM o),
cost AS (SELECT month, coalesce(marketing_cost, 0) AS cost FROM marketing_cost WHERE regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])')),
cells AS (SELECT won, datediff('month', won, m) AS since, sum(total) AS revenue FROM w GROUP BY 1, 2),
cum AS (SELECT *, sum(revenue) OVER (PARTITION BY won ORDER BY since) AS so_far FROM cells),
won AS (SELECT won, count(DISTINCT (tenant_id, user_id)) AS n FROM w GROUP BY 1)
SELECT strftime(won.won, '%Y-%m') AS month, n AS new_customers, coalesce(max(cost), 0)::DECIMAL(18,2) AS cost,
       coalesce(max(cost), 0)::DOUBLE / n AS cac, sum(revenue)::DECIMAL(28,2) AS revenue,
       min(CASE WHEN cost > 0 AND so_far >= cost THEN since END)::INT AS payback_months
FROM won JOIN cum ON won.won = cum.won LEFT JOIN cost ON cost.month = strftime(won.won, '%Y-%m') GROUP BY won.won, n
