WITH spend AS (
    SELECT member_id, sum(total::DECIMAL(18, 2)) AS amount FROM member_transactions
    WHERE transaction_type = 'purchase' AND transaction_date >= '2025-04-01' GROUP BY member_id
)
SELECT member_id, tier AS stored_tier, coalesce(amount, 0)::DOUBLE AS annual_spend,
       CASE WHEN amount >= 3000 THEN 'Platinum' WHEN amount >= 1500 THEN 'Gold'
            WHEN amount >= 500 THEN 'Silver' ELSE 'Bronze' END AS qualified_tier,
       CASE sign(list_position(['Bronze', 'Silver', 'Gold', 'Platinum'], qualified_tier)
                 - list_position(['Bronze', 'Silver', 'Gold', 'Platinum'], tier))
           WHEN 1 THEN 'up' WHEN 0 THEN 'same' WHEN -1 THEN 'down'
       END AS movement
FROM loyalty_members LEFT JOIN spend USING (member_id)
