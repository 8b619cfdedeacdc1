WITH active AS (
    SELECT tier, DATE '2026-04-01' - max(transaction_date) AS idle,
           sum(total::DECIMAL(18, 2)) FILTER (transaction_type = 'purchase') AS spend
    FROM loyalty_members LEFT JOIN member_transactions USING (member_id)
    WHERE member_status = 'active' GROUP BY member_id, tier
)
SELECT tier,
       CASE WHEN idle <= 90 THEN 'Active' WHEN idle <= 180 THEN 'Watch'
            WHEN idle <= 365 THEN 'At Risk' ELSE 'Lapsed' END AS band,
       count(*) AS members,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY tier) AS tier_share_pct,
       coalesce(sum(spend), 0)::DOUBLE AS total_spend
FROM active GROUP BY tier, band
