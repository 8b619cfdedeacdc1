WITH sales AS (
    SELECT tier, transaction_date, transaction_type, total::DECIMAL(18, 2) AS amount
    FROM member_transactions JOIN loyalty_members USING (member_id) JOIN stores USING (store_id)
), totals (question, label, row_count, amount, amounts) AS (
    SELECT 'transactions_by_tier', tier, count(*), sum(amount)::DOUBLE, count(amount)
        FROM sales WHERE transaction_date >= '2026-03-01' GROUP BY tier
    UNION ALL SELECT 'revenue_this_year', 'all', count(*), sum(amount)::DOUBLE, count(amount)
        FROM sales WHERE year(transaction_date) = 2026 AND transaction_type = 'purchase'
    UNION ALL SELECT 'last_30_days', 'all', count(*), sum(amount)::DOUBLE, count(amount)
        FROM sales WHERE transaction_date >= '2026-03-02'
    UNION ALL SELECT 'points_by_type', activity_type, count(*),
                     sum(abs(points_amount::BIGINT))::DOUBLE, count(points_amount)
        FROM member_points SEMI JOIN loyalty_members USING (member_id)
        WHERE activity_date >= '2026-01-01' GROUP BY activity_type
)
SELECT question, label, row_count, coalesce(totals.amount, 0) AS amount,
       totals.amount / amounts AS average
FROM totals
UNION ALL
SELECT 'new_members', enrollment_source, count(*), NULL, NULL
FROM loyalty_members WHERE enrollment_date >= '2026-03-01' GROUP BY enrollment_source
