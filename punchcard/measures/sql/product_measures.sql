WITH stacked AS (
    SELECT category, subcategory, brand, sku, true AS is_product, is_bonus_eligible,
           unit_price::DECIMAL(18, 2) AS price
    FROM sku_reference
    UNION ALL BY NAME
    SELECT product.category, subcategory, brand, product.sku, is_bonus_eligible, item_id,
           line.sku AS sold_sku, quantity, is_return, line_total::DECIMAL(18, 2) AS amount
    FROM transaction_items line LEFT JOIN sku_reference product ON product.sku = line.sku
)
SELECT CASE grouping(category, subcategory, brand, sku)
           WHEN 0 THEN 'sku' WHEN 1 THEN 'brand' WHEN 3 THEN 'subcategory' WHEN 7 THEN 'category'
           ELSE 'all'
       END AS level,
       category, subcategory, brand, sku,
       count(is_product) AS catalog_products,
       count(is_product) FILTER (is_bonus_eligible) AS bonus_products,
       sum(price)::DOUBLE / count(price) AS avg_list_price,
       count(item_id) AS line_items,
       coalesce(sum(amount), 0)::DOUBLE AS net_revenue,
       sum(amount)::DOUBLE / count(amount) AS avg_line_value,
       coalesce(sum(quantity), 0)::BIGINT AS units_moved,
       count(DISTINCT sold_sku) AS unique_skus_sold,
       coalesce(sum(quantity) FILTER (NOT is_return), 0)::BIGINT AS units_sold,
       coalesce(sum(amount) FILTER (NOT is_return), 0)::DOUBLE AS line_revenue,
       coalesce(sum(amount) FILTER (NOT is_return AND is_bonus_eligible), 0)::DOUBLE
           AS bonus_revenue
FROM stacked
GROUP BY ROLLUP (category, subcategory, brand, sku)
