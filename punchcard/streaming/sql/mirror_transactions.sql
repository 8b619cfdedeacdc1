WITH winners AS (
    SELECT *, try_cast(payload AS JSON) AS body FROM mirror_changes
    WHERE table_name = 'member_transactions' AND transaction_id IS NOT NULL
      AND (op = 'delete' OR op IN ('insert', 'update') AND json_type(body) = 'OBJECT')
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY change_seq DESC) = 1
)
SELECT *, NULL::BIGINT AS last_change_seq
FROM member_transactions ANTI JOIN winners USING (transaction_id)
UNION ALL
SELECT transaction_id, member_id, store_id,
       unnest(json_transform(body, '{
           "transaction_date": "DATE", "transaction_type": "VARCHAR", "subtotal": "DOUBLE",
           "tax": "DOUBLE", "total": "DOUBLE", "item_count": "INTEGER", "channel": "VARCHAR",
           "order_id": "VARCHAR", "created_at": "TIMESTAMPTZ"}')),
       change_seq
FROM winners WHERE op <> 'delete'
