SELECT table_name, if(transaction_date < DATE '2023-04-01', 'archived', 'kept') AS place,
       date_trunc('month', transaction_date)::DATE AS month, count(*) AS row_count,
       coalesce(sum(total::DECIMAL(18, 2)), 0)::DOUBLE AS amount
FROM (
    SELECT 'member_transactions' AS table_name, transaction_date, total FROM member_transactions
    UNION ALL
    SELECT 'transaction_items', transaction_date, line_total
    FROM transaction_items LEFT JOIN member_transactions USING (transaction_id)
)
GROUP BY ALL
