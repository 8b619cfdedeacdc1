WITH counts (subject, row_count, low, high) AS (
    SELECT 'stores', count(*), 400, 600 FROM stores
    UNION ALL SELECT 'sku_reference', count(*), 1500, 6000 FROM sku_reference
    UNION ALL SELECT 'coupon_rules', count(*), 50, 200 FROM coupon_rules
    UNION ALL SELECT 'csr', count(*), 100, 600 FROM csr
    UNION ALL SELECT 'loyalty_members', count(*), 40000, 60000 FROM loyalty_members
    UNION ALL SELECT 'member_transactions', count(*), 400000, 600000 FROM member_transactions
    UNION ALL SELECT 'transaction_items', count(*), 100000, 2000000 FROM transaction_items
    UNION ALL SELECT 'member_points', count(*), 80000, 600000 FROM member_points
    UNION ALL SELECT 'coupons', count(*), 150000, 250000 FROM coupons
    UNION ALL SELECT 'csr_activities', count(*), 8000, 60000 FROM csr_activities
)
SELECT subject, row_count, NULL::DATE AS first_date, NULL::DATE AS last_date,
       if(row_count BETWEEN low AND high, 'PASS', 'FAIL') AS status
FROM counts
UNION ALL
SELECT 'date_range', NULL, min(transaction_date), max(transaction_date),
       if(min(transaction_date) <= '2023-03-01' AND max(transaction_date) >= '2025-12-01',
          'PASS', 'FAIL')
FROM member_transactions
