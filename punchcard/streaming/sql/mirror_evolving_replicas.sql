WITH winners AS (
    SELECT *, try_cast(payload AS JSON) AS body,
           CASE table_name WHEN 'loyalty_members' THEN member_id
                           WHEN 'member_transactions' THEN transaction_id END AS row_id
    FROM mirror_changes
    WHERE row_id IS NOT NULL
      AND (op = 'delete' OR op IN ('insert', 'update') AND json_type(body) = 'OBJECT')
    QUALIFY row_number() OVER (PARTITION BY table_name, row_id ORDER BY change_seq DESC) = 1
), declared (table_name, column_name) AS (
    SELECT 'loyalty_members', column_name FROM (DESCRIBE loyalty_members)
    UNION ALL SELECT 'member_transactions', column_name FROM (DESCRIBE member_transactions)
), fields AS (
    SELECT *, unnest(json_keys(body)) AS column_name FROM winners WHERE op <> 'delete'
)
SELECT table_name, row_id, column_name, change_seq AS last_change_seq,
       body ->> column_name AS value_text
FROM fields ANTI JOIN declared USING (table_name, column_name)
WHERE value_text IS NOT NULL
