SELECT transaction_date, region,
       count(*) AS transaction_count,
       count(*) FILTER (transaction_type = 'purchase') AS purchase_count,
       coalesce(sum(total::DECIMAL(18, 2)) FILTER (transaction_type = 'purchase'), 0)::DOUBLE
           AS revenue,
       coalesce(sum(abs(total)::DECIMAL(18, 2)) FILTER (transaction_type = 'return'), 0)::DOUBLE
           AS refunds
FROM member_transactions LEFT JOIN stores USING (store_id)
WHERE transaction_date IS NOT NULL
GROUP BY ALL
