WITH lines AS (
    SELECT sku, transaction_id, member_id, quantity, is_return, line_total::DECIMAL(18, 2) AS amount
    FROM transaction_items JOIN member_transactions USING (transaction_id)
)
SELECT sku, product_name, category, subcategory, brand, unit_price AS list_price, is_bonus_eligible,
       is_skip_sku,
       coalesce(sum(quantity) FILTER (NOT is_return), 0)::BIGINT AS units_sold,
       coalesce(sum(amount) FILTER (NOT is_return), 0)::DOUBLE AS total_revenue,
       coalesce(sum(quantity) FILTER (is_return), 0)::BIGINT AS units_returned,
       if(units_sold = 0, 0, 100 * units_returned / units_sold) AS return_rate_pct,
       count(DISTINCT transaction_id) AS transaction_count,
       count(DISTINCT member_id) AS unique_buyers
FROM sku_reference LEFT JOIN lines USING (sku)
GROUP BY ALL
