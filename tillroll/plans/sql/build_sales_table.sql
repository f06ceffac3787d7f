SELECT l.order_item_id, l.order_id, l.tenant_id, o.user_id, o.order_ts, strftime(o.order_ts, '%Y-%m') AS month,
       o.channel, l.sku, l.product_name, l.category, l.quantity, l.total,
       coalesce(regexp_matches(l.sku, '^[Nn][Oo][Ss][Kk][Uu]'), true) AS is_placeholder
FROM (SELECT DISTINCT * FROM store_order_lines) l
JOIN store_orders o ON o.order_id = l.order_id AND o.tenant_id = l.tenant_id
WHERE o.order_ts IS NOT NULL
