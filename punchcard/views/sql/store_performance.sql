WITH sales AS (
    SELECT *, if(transaction_type = 'purchase', total, NULL)::DECIMAL(18, 2) AS paid
    FROM member_transactions
)
SELECT stores.*,
       count(transaction_id) AS total_transactions,
       count(*) FILTER (transaction_type = 'purchase') AS purchase_count,
       count(*) FILTER (transaction_type = 'return') AS return_count,
       coalesce(sum(paid), 0)::DOUBLE AS total_revenue,
       sum(paid)::DOUBLE / count(paid) AS avg_transaction_value,
       count(DISTINCT member_id) AS unique_members,
       min(transaction_date) AS first_transaction_date,
       max(transaction_date) AS last_transaction_date
FROM stores LEFT JOIN sales USING (store_id)
GROUP BY ALL
