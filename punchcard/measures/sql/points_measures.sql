WITH accounts AS (
    SELECT member_id,
           first(balance_after ORDER BY point_id DESC) FILTER (member_id IS NOT NULL) AS latest,
           max(balance_after) FILTER (member_id IS NOT NULL) AS peak,
           sum(points_amount) FILTER (activity_type = 'earn') AS earned,
           sum(points_amount) FILTER (activity_type = 'redeem') AS redeemed
    FROM member_points GROUP BY member_id
)
SELECT if(grouping(tier) = 1, 'all', 'tier') AS level, tier,
       coalesce(sum(latest), 0)::BIGINT AS current_balance,
       current_balance * 0.01::DOUBLE AS points_liability,
       avg(peak) AS avg_peak_balance,
       coalesce(sum(earned), 0)::BIGINT AS points_earned,
       abs(coalesce(sum(redeemed), 0))::BIGINT AS points_redeemed
FROM accounts LEFT JOIN loyalty_members USING (member_id)
GROUP BY ROLLUP (tier)
