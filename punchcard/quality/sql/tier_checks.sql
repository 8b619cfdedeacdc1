-- Spend is in cents and the other figures are in tenths, all rounded half up.
WITH spend AS (
    SELECT tier, count(DISTINCT member_id) AS buyers,
           (2 * coalesce(sum(round(total * 100)::BIGINT), 0) + buyers) // (2 * buyers) AS cents
    FROM member_transactions JOIN loyalty_members USING (member_id)
    WHERE transaction_type = 'purchase' GROUP BY tier
), visits AS (
    SELECT tier, count(DISTINCT member_id) AS members,
           (20 * count(transaction_id) + members) // (2 * members) AS tenths
    FROM loyalty_members LEFT JOIN member_transactions USING (member_id) GROUP BY tier
), opt_ins AS (
    SELECT tier, (2000 * count(*) FILTER (opt_in_email) + count(*)) // (2 * count(*)) AS tenths
    FROM loyalty_members GROUP BY tier
), redemption AS (
    SELECT (2000 * count(*) FILTER (status = 'redeemed') + count(*)) // (2 * count(*)) AS tenths
    FROM coupons JOIN loyalty_members USING (member_id) GROUP BY tier
), steps (lower_tier, higher_tier) AS (
    VALUES ('Bronze', 'Silver'), ('Silver', 'Gold'), ('Gold', 'Platinum')
)
SELECT 'tier_spend' AS check_name, count(*)::DOUBLE AS metric,
       if(count(*) = 0, 'PASS', 'FAIL') AS status
FROM steps JOIN spend below ON below.tier = lower_tier JOIN spend above ON above.tier = higher_tier
WHERE below.cents > 0 AND above.cents > 0 AND above.cents <= below.cents
UNION ALL
SELECT 'tier_frequency',
       coalesce(max(tenths) FILTER (tier = 'Platinum')
                / nullif(coalesce(max(tenths) FILTER (tier = 'Bronze'), 10), 0), 0) AS figure,
       if(figure < 1.5, 'FAIL', 'PASS')
FROM visits
UNION ALL
SELECT 'tier_opt_in',
       (coalesce(max(tenths) FILTER (tier = 'Platinum'), 0)
        - coalesce(max(tenths) FILTER (tier = 'Bronze'), 0)) / 10 AS figure,
       if(figure > 0, 'PASS', 'FAIL')
FROM opt_ins
UNION ALL
SELECT 'tier_redemption', coalesce(max(tenths) - min(tenths), 0) / 10 AS figure,
       if(figure > 5, 'PASS', 'WARN')
FROM redemption
