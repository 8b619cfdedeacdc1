WITH lines AS (
    SELECT sku, quantity, is_return, line_total::DECIMAL(18, 2) AS amount
    FROM transaction_items SEMI JOIN member_transactions USING (transaction_id)
)
SELECT sku, product_name, category,
       coalesce(sum(quantity) FILTER (NOT is_return), 0)::BIGINT AS units_sold,
       coalesce(sum(quantity) FILTER (is_return), 0)::BIGINT AS units_returned,
       coalesce(sum(amount) FILTER (NOT is_return), 0)::DOUBLE AS revenue
FROM sku_reference LEFT JOIN lines USING (sku)
GROUP BY ALL ORDER BY revenue DESC, sku LIMIT 15
