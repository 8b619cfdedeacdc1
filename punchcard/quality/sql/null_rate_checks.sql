WITH filled AS (
    SELECT 'loyalty_members' AS table_name, count(*) AS row_count,
           count(COLUMNS(['member_id', 'tier', 'member_status', 'enrollment_date']))
    FROM loyalty_members
    UNION ALL BY NAME
    SELECT 'member_transactions' AS table_name, count(*) AS row_count,
           count(COLUMNS(['transaction_id', 'member_id', 'store_id', 'transaction_date', 'total']))
    FROM member_transactions
    UNION ALL BY NAME
    SELECT 'transaction_items' AS table_name, count(*) AS row_count,
           count(COLUMNS(['item_id', 'transaction_id', 'sku', 'line_total']))
    FROM transaction_items
    UNION ALL BY NAME
    SELECT 'member_points' AS table_name, count(*) AS row_count,
           count(COLUMNS(['point_id', 'member_id', 'activity_type', 'points_amount']))
    FROM member_points
    UNION ALL BY NAME
    SELECT 'coupons' AS table_name, count(*) AS row_count, count(COLUMNS(['coupon_id', 'status']))
    FROM coupons
    UNION ALL BY NAME
    SELECT 'csr_activities' AS table_name, count(*) AS row_count,
           count(COLUMNS(['activity_id', 'csr_id', 'member_id', 'activity_type']))
    FROM csr_activities
)
SELECT table_name, column_name, row_count,
       row_count - filled_rows AS null_count,
       100 * null_count / greatest(row_count, 1) AS null_pct,
       if(1000 * null_count > row_count, 'WARN', 'PASS') AS status
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, row_count))
      INTO NAME column_name VALUE filled_rows)
