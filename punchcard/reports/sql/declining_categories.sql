WITH sold AS (
    SELECT sku, strftime(transaction_date, '%Y-%m') AS month, line_total::DECIMAL(18, 2) AS amount
    FROM transaction_items JOIN member_transactions USING (transaction_id) WHERE NOT is_return
)
SELECT category,
       coalesce(sum(amount) FILTER (month = '2025-12'), 0)::DOUBLE AS base_revenue,
       coalesce(sum(amount) FILTER (month = '2026-01'), 0)::DOUBLE AS revenue_1,
       coalesce(sum(amount) FILTER (month = '2026-02'), 0)::DOUBLE AS revenue_2,
       coalesce(sum(amount) FILTER (month = '2026-03'), 0)::DOUBLE AS revenue_3,
       (revenue_1 < base_revenue)::INT + (revenue_2 < revenue_1)::INT + (revenue_3 < revenue_2)::INT
           AS falling_months,
       falling_months = 3 AS is_declining
FROM sku_reference LEFT JOIN sold USING (sku)
GROUP BY category
