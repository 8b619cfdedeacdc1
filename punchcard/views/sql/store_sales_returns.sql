WITH sales AS (
    SELECT *,
           if(transaction_type = 'purchase', total, NULL)::DECIMAL(18, 2) AS paid,
           if(transaction_type = 'return', abs(total), NULL)::DECIMAL(18, 2) AS refunded
    FROM member_transactions
)
SELECT store_id, store_name, city, state, region, store_type,
       count(transaction_id) AS total_transactions,
       count(DISTINCT member_id) AS unique_members,
       coalesce(sum(paid), 0)::DOUBLE AS total_sales,
       coalesce(sum(refunded), 0)::DOUBLE AS total_returns,
       sum(paid)::DOUBLE / count(paid) AS avg_transaction_value
FROM stores LEFT JOIN sales USING (store_id)
GROUP BY ALL
