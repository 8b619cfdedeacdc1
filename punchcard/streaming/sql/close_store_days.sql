WITH arrivals AS (
    SELECT *,
           max(transaction_date) OVER (PARTITION BY store_id ORDER BY created_at, transaction_id)
               > transaction_date + 2 AS is_late,
           max(transaction_date) OVER (PARTITION BY store_id) > transaction_date + 2 AS is_closed
    FROM member_transactions
    WHERE store_id IS NOT NULL AND transaction_date IS NOT NULL AND created_at IS NOT NULL
)
SELECT store_id, transaction_date,
       CASE WHEN is_late THEN 'correction' WHEN is_closed THEN 'final' ELSE 'open' END AS entry_type,
       if(is_late, transaction_id, NULL) AS transaction_id,
       count(*) AS transaction_count,
       coalesce(sum(total::DECIMAL(18, 2)) FILTER (transaction_type = 'purchase'), 0)::DOUBLE
           AS revenue
FROM arrivals GROUP BY 1, 2, 3, 4
