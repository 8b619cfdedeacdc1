WITH winners AS (
    SELECT *, try_cast(payload AS JSON) AS body FROM mirror_changes
    WHERE table_name = 'member_transactions' AND transaction_id IS NOT NULL
      AND (op = 'delete' OR op IN ('insert', 'update') AND json_type(body) = 'OBJECT')
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY change_seq DESC) = 1
), replica AS (
    SELECT store_id, transaction_date, transaction_type, total
    FROM member_transactions ANTI JOIN winners USING (transaction_id)
    UNION ALL
    SELECT store_id, try_cast(body ->> 'transaction_date' AS DATE), body ->> 'transaction_type',
           try_cast(body ->> 'total' AS DOUBLE)
    FROM winners WHERE op <> 'delete'
)
SELECT store_id, date_trunc('month', transaction_date)::DATE AS month, count(*) AS purchase_count,
       coalesce(sum(total::DECIMAL(18, 2)), 0)::DOUBLE AS revenue
FROM replica WHERE transaction_type = 'purchase' AND transaction_date IS NOT NULL
GROUP BY ALL
