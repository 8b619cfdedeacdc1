WITH moved AS (
    SELECT sku,
           coalesce(sum(quantity) FILTER (NOT is_return), 0)::BIGINT AS units_sold,
           coalesce(sum(quantity) FILTER (is_return), 0)::BIGINT AS units_returned
    FROM transaction_items
    SEMI JOIN member_transactions USING (transaction_id) SEMI JOIN sku_reference USING (sku)
    GROUP BY sku
)
SELECT sku, product_name, brand, category, units_sold, units_returned,
       100 * units_returned / units_sold AS return_rate_pct,
       return_rate_pct / (SELECT nullif(100 * sum(units_returned) / nullif(sum(units_sold), 0), 0)
                          FROM moved) AS network_multiple,
       (row_number() OVER (ORDER BY return_rate_pct DESC, sku))::INT AS return_rank
FROM moved JOIN sku_reference USING (sku)
WHERE units_sold >= 50 AND 10 * units_returned > units_sold
