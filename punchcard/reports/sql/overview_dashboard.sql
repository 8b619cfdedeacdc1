WITH spend AS (
    SELECT sum(total::DECIMAL(18, 2)) AS amount
    FROM member_transactions SEMI JOIN loyalty_members USING (member_id)
    WHERE transaction_type = 'purchase' GROUP BY member_id
), top_members AS (
    SELECT member_id, coalesce(sum(points_amount) FILTER (points_amount > 0), 0) AS gained
    FROM loyalty_members LEFT JOIN member_points USING (member_id)
    GROUP BY member_id ORDER BY gained DESC, member_id LIMIT 10
)
SELECT 'card' AS visual, 'active_members' AS label, count(*)::DOUBLE AS value
    FROM loyalty_members WHERE member_status = 'active'
UNION ALL SELECT 'card', 'points_outstanding', coalesce(sum(points_amount), 0)
    FROM member_points SEMI JOIN loyalty_members USING (member_id)
UNION ALL SELECT 'card', 'avg_lifetime_spend', sum(amount)::DOUBLE / count(amount) FROM spend
UNION ALL SELECT 'card', 'total_revenue', coalesce(sum(total::DECIMAL(18, 2)), 0)::DOUBLE
    FROM member_transactions WHERE transaction_type = 'purchase'
UNION ALL SELECT 'members_by_tier', tier, count(*) FROM loyalty_members GROUP BY tier
UNION ALL SELECT 'transactions_by_channel', channel, count(*)
    FROM member_transactions GROUP BY channel
UNION ALL SELECT 'enrollments', strftime(enrollment_date, '%Y-%m'), count(*)
    FROM loyalty_members GROUP BY 2
UNION ALL SELECT 'top_members', member_id::VARCHAR, gained FROM top_members
