WITH lines AS (
    SELECT transaction_id, count(*) AS found, sum(coalesce(line_total, 0)::DECIMAL(18, 2)) AS amount
    FROM transaction_items GROUP BY transaction_id
), earns AS (
    SELECT transaction_id, entry.member_id <> sale.member_id AS is_foreign
    FROM member_transactions sale
    JOIN member_points entry ON reference_id = transaction_id::VARCHAR AND activity_type = 'earn'
)
SELECT transaction_id, 'no_lines' AS issue
FROM member_transactions ANTI JOIN lines USING (transaction_id)
UNION ALL
SELECT transaction_id, 'line_count' FROM member_transactions JOIN lines USING (transaction_id)
WHERE found <> item_count
UNION ALL
SELECT transaction_id, 'line_sum' FROM member_transactions JOIN lines USING (transaction_id)
WHERE amount <> subtotal::DECIMAL(18, 2)
UNION ALL
SELECT transaction_id, 'header_sum' FROM member_transactions
WHERE subtotal::DECIMAL(18, 2) + tax::DECIMAL(18, 2) <> total::DECIMAL(18, 2)
UNION ALL
SELECT transaction_id, 'possible_duplicate' FROM member_transactions
QUALIFY transaction_id > min(transaction_id) OVER (
    PARTITION BY member_id, store_id, transaction_date, transaction_type, subtotal, tax, total,
                 item_count, channel, order_id)
UNION ALL
SELECT transaction_id, 'double_earn' FROM earns GROUP BY transaction_id HAVING count(*) > 1
UNION ALL
SELECT DISTINCT transaction_id, 'foreign_earn' FROM earns WHERE is_foreign
