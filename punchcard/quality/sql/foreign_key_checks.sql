WITH links (child_table, child_column, parent_table, orphan_rows) AS (
    SELECT 'member_transactions', 'member_id', 'loyalty_members', count(*)
        FROM member_transactions ANTI JOIN loyalty_members USING (member_id)
    UNION ALL SELECT 'member_transactions', 'store_id', 'stores', count(*)
        FROM member_transactions ANTI JOIN stores USING (store_id)
    UNION ALL SELECT 'transaction_items', 'transaction_id', 'member_transactions', count(*)
        FROM transaction_items ANTI JOIN member_transactions USING (transaction_id)
    UNION ALL SELECT 'transaction_items', 'sku', 'sku_reference', count(*)
        FROM transaction_items ANTI JOIN sku_reference USING (sku)
    UNION ALL SELECT 'coupons', 'member_id', 'loyalty_members', count(member_id)
        FROM coupons ANTI JOIN loyalty_members USING (member_id)
    UNION ALL SELECT 'csr_activities', 'csr_id', 'csr', count(*)
        FROM csr_activities ANTI JOIN csr USING (csr_id)
    UNION ALL SELECT 'csr_activities', 'member_id', 'loyalty_members', count(*)
        FROM csr_activities ANTI JOIN loyalty_members USING (member_id)
)
SELECT *, if(orphan_rows = 0, 'PASS', 'FAIL') AS status FROM links
