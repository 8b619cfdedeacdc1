WITH census (table_name, row_count, column_count) AS (
    SELECT 'stores', count(*), 8 FROM stores
    UNION ALL SELECT 'sku_reference', count(*), 9 FROM sku_reference
    UNION ALL SELECT 'coupon_rules', count(*), 11 FROM coupon_rules
    UNION ALL SELECT 'csr', count(*), 6 FROM csr
    UNION ALL SELECT 'loyalty_members', count(*), 14 FROM loyalty_members
    UNION ALL SELECT 'member_transactions', count(*), 12 FROM member_transactions
    UNION ALL SELECT 'transaction_items', count(*), 9 FROM transaction_items
    UNION ALL SELECT 'member_points', count(*), 10 FROM member_points
    UNION ALL SELECT 'coupons', count(*), 13 FROM coupons
    UNION ALL SELECT 'csr_activities', count(*), 7 FROM csr_activities
)
FROM census
UNION ALL SELECT 'TOTAL', sum(row_count)::BIGINT, sum(column_count)::INT FROM census
