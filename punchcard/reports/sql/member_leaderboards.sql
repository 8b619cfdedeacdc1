WITH spend AS (
    SELECT member_id, tier,
           coalesce(sum(total::DECIMAL(18, 2)) FILTER (transaction_type = 'purchase'), 0) AS amount
    FROM loyalty_members LEFT JOIN member_transactions USING (member_id)
    WHERE member_status = 'active' GROUP BY ALL
), ledger AS (
    SELECT member_id, member_status,
           coalesce(sum(points_amount), 0) AS balance,
           coalesce(sum(points_amount) FILTER (points_amount > 0), 0) AS gained
    FROM loyalty_members LEFT JOIN member_points USING (member_id) GROUP BY ALL
), scores (board, member_id, score) AS (
    SELECT 'spend', member_id, amount::DOUBLE FROM spend
    UNION ALL SELECT 'platinum_spend', member_id, amount::DOUBLE FROM spend WHERE tier = 'Platinum'
    UNION ALL SELECT 'points_balance', member_id, balance FROM ledger WHERE member_status = 'active'
    UNION ALL SELECT 'points_earned', member_id, gained FROM ledger
    UNION ALL SELECT 'status_changes', member_id, count(*) FROM csr_activities
        WHERE activity_type = 'status_change' AND year(activity_date) = 2026 GROUP BY member_id
)
SELECT board, (row_number() OVER (PARTITION BY board ORDER BY score DESC, member_id))::INT AS place,
       member_id, first_name || ' ' || last_name AS full_name, tier, score
FROM scores JOIN loyalty_members USING (member_id)
QUALIFY place <= 20
