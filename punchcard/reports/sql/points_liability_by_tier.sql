WITH holders AS (
    SELECT tier, sum(points_amount) AS balance,
           NOT EXISTS (FROM member_transactions sale
                       WHERE sale.member_id = holder.member_id
                         AND transaction_date > '2025-10-01') AS dormant
    FROM loyalty_members holder JOIN member_points USING (member_id)
    WHERE member_status = 'active'
    GROUP BY holder.member_id, tier HAVING balance > 0
)
SELECT if(grouping(tier) = 1, 'all', 'tier') AS level, tier,
       count(*) AS holders,
       coalesce(sum(balance), 0)::BIGINT AS points,
       sum(balance) / count(*) AS avg_points,
       points * 0.01::DOUBLE AS liability,
       count(*) FILTER (dormant) AS dormant_holders,
       coalesce(sum(balance) FILTER (dormant), 0)::BIGINT AS dormant_points,
       dormant_points * 0.01::DOUBLE AS dormant_liability
FROM holders GROUP BY ROLLUP (tier)
