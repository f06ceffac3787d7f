-- Valid months of both spend sheets merged; the marketing cost sheet is the cost.
WITH a AS (SELECT month, ad_spend FROM ad_spend WHERE regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])')),
m AS (SELECT month, marketing_cost FROM marketing_cost WHERE regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])'))
SELECT coalesce(a.month, m.month) AS month,
       coalesce(a.ad_spend, 0)::DECIMAL(18,2) AS ad_spend,
       coalesce(m.marketing_cost, 0)::DECIMAL(18,2) AS marketing_cost,
       coalesce(m.marketing_cost, 0)::DECIMAL(18,2) AS cost
FROM a FULL OUTER JOIN m ON a.month = m.month
