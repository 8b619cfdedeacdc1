WITH erased AS (
    SELECT member_id FROM mirror_changes
    WHERE table_name = 'loyalty_members' AND member_id IS NOT NULL
      AND (op = 'delete'
           OR op IN ('insert', 'update') AND json_type(try_cast(payload AS JSON)) = 'OBJECT')
    GROUP BY member_id HAVING arg_max(op, change_seq) = 'delete'
), marked (table_name, removed) AS (
    SELECT 'loyalty_members', member_id IN (FROM erased) FROM loyalty_members
    UNION ALL SELECT 'member_transactions', member_id IN (FROM erased) FROM member_transactions
    UNION ALL SELECT 'member_points', member_id IN (FROM erased) FROM member_points
    UNION ALL SELECT 'coupons', member_id IN (FROM erased) FROM coupons
    UNION ALL SELECT 'csr_activities', member_id IN (FROM erased) FROM csr_activities
    UNION ALL SELECT 'transaction_items',
                     transaction_id IN (SELECT transaction_id
                                        FROM member_transactions JOIN erased USING (member_id))
        FROM transaction_items
), listed AS (
    SELECT unnest(['loyalty_members', 'member_transactions', 'member_points', 'coupons',
                   'csr_activities', 'transaction_items']) AS table_name
)
SELECT listed.table_name, count(marked.table_name) AS rows_before,
       count(*) FILTER (removed) AS rows_removed, rows_before - rows_removed AS rows_after
FROM listed LEFT JOIN marked ON marked.table_name = listed.table_name
GROUP BY listed.table_name
