WITH lines AS (SELECT sku, item_id, quantity, line_total FROM transaction_items)
SELECT sku, product_name, category, subcategory, brand, unit_price,
       count(item_id) AS times_sold,
       sum(quantity)::BIGINT AS total_quantity_sold,
       sum(line_total::DECIMAL(18, 2))::DOUBLE AS total_revenue
FROM sku_reference LEFT JOIN lines USING (sku)
GROUP BY ALL
