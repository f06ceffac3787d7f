-- One name per real tenant 616 SKU and how many names it has carried.
SELECT sku, min(product_name) AS product_name, count(DISTINCT product_name) AS name_count
FROM store_order_lines
WHERE tenant_id = 616 AND sku IS NOT NULL AND NOT regexp_matches(sku, '^[Nn][Oo][Ss][Kk][Uu]')
GROUP BY 1
