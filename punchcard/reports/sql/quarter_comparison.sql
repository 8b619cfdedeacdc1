WITH lines AS (
    SELECT sku, sku_reference.category, transaction_date, line_total
    FROM transaction_items
    JOIN member_transactions USING (transaction_id) JOIN sku_reference USING (sku)
    WHERE NOT is_return
), amounts (dimension, label, day, amount) AS (
    SELECT 'category', category, transaction_date, line_total FROM lines
    UNION ALL SELECT 'sku', sku, transaction_date, line_total FROM lines
    UNION ALL SELECT 'store', store_id::VARCHAR, transaction_date, total
        FROM member_transactions JOIN stores USING (store_id) WHERE transaction_type = 'purchase'
), quarters AS (
    SELECT dimension, label,
           coalesce(sum(round(amount * 100)::BIGINT) FILTER (year(day) = 2026), 0) AS latest,
           coalesce(sum(round(amount * 100)::BIGINT) FILTER (year(day) = 2025), 0) AS earlier
    FROM amounts WHERE day BETWEEN '2025-10-01' AND '2026-03-31' GROUP BY ALL
)
SELECT dimension, label, latest / 100 AS current_revenue, earlier / 100 AS previous_revenue,
       (latest - earlier) / 100 AS revenue_change,
       100 * (latest - earlier) / nullif(earlier, 0) AS change_pct
FROM quarters
