-- Quintile score of every tenant 616 order total (exact linear-interpolation edges).
WITH o AS (SELECT order_id, total FROM store_orders WHERE tenant_id = 616),
q AS (SELECT quantile_cont(total::DOUBLE, [0, 0.2, 0.4, 0.6, 0.8, 1]) AS e FROM o)
SELECT order_id, total,
       CASE WHEN total IS NOT NULL THEN greatest(1, len(list_filter(list_distinct(e), lambda x: x < total::DOUBLE)))::INT END AS score
FROM o, q
