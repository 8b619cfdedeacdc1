WITH winners AS (
    SELECT *, try_cast(payload AS JSON) AS body,
           CASE table_name WHEN 'loyalty_members' THEN member_id
                           WHEN 'member_transactions' THEN transaction_id END AS row_id
    FROM mirror_changes
    WHERE row_id IS NOT NULL
      AND (op = 'delete' OR op IN ('insert', 'update') AND json_type(body) = 'OBJECT')
    QUALIFY row_number() OVER (PARTITION BY table_name, row_id ORDER BY change_seq DESC) = 1
), members AS (
    SELECT m.member_id, first_name || ' ' || last_name AS member_name, tier AS member_tier
    FROM loyalty_members m ANTI JOIN winners ON table_name = 'loyalty_members' AND row_id = m.member_id
    UNION ALL
    SELECT row_id, (body ->> 'first_name') || ' ' || (body ->> 'last_name'), body ->> 'tier'
    FROM winners WHERE table_name = 'loyalty_members' AND op <> 'delete'
), transactions AS (
    SELECT t.* FROM member_transactions t
    ANTI JOIN winners ON table_name = 'member_transactions' AND row_id = t.transaction_id
    UNION ALL
    SELECT transaction_id, member_id, store_id,
           unnest(json_transform(body, '{
               "transaction_date": "DATE", "transaction_type": "VARCHAR", "subtotal": "DOUBLE",
               "tax": "DOUBLE", "total": "DOUBLE", "item_count": "INTEGER", "channel": "VARCHAR",
               "order_id": "VARCHAR", "created_at": "TIMESTAMPTZ"}'))
    FROM winners WHERE table_name = 'member_transactions' AND op <> 'delete'
)
SELECT transaction_id, member_id, member_name, member_tier,
       store_id, store_name, city AS store_city, state AS store_state, region AS store_region,
       transactions.* EXCLUDE (transaction_id, member_id, store_id)
FROM transactions JOIN members USING (member_id) JOIN stores USING (store_id)
