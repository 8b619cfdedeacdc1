WITH valid AS (
    SELECT DISTINCT table_name, op, change_seq, try_cast(payload AS JSON) AS body,
           CASE table_name WHEN 'loyalty_members' THEN member_id
                           WHEN 'member_transactions' THEN transaction_id END AS id
    FROM mirror_changes
    WHERE id IS NOT NULL
      AND (op = 'delete' OR op IN ('insert', 'update') AND json_type(body) = 'OBJECT')
), changes AS (
    SELECT *, change_seq = max(change_seq) OVER (PARTITION BY table_name, id) AS wins FROM valid
), snapshot (table_name, id) AS (
    SELECT 'loyalty_members', member_id FROM loyalty_members
    UNION ALL SELECT 'member_transactions', transaction_id FROM member_transactions
), replica AS (
    SELECT table_name FROM snapshot ANTI JOIN changes USING (table_name, id)
    UNION ALL SELECT table_name FROM changes WHERE wins AND op <> 'delete'
), declared (table_name, column_name) AS (
    SELECT 'loyalty_members', column_name FROM (DESCRIBE loyalty_members)
    UNION ALL SELECT 'member_transactions', column_name FROM (DESCRIBE member_transactions)
), fields AS (
    SELECT *, unnest(json_keys(body)) AS column_name FROM changes WHERE op <> 'delete'
)
SELECT table_name, column_name, min(change_seq) AS first_change_seq, count(*) AS change_count,
       count(body ->> column_name) FILTER (wins) AS filled_rows,
       (SELECT count(*) FROM replica WHERE table_name = fields.table_name) - filled_rows
           AS null_rows
FROM fields ANTI JOIN declared USING (table_name, column_name)
GROUP BY table_name, column_name
