WITH funnel AS (
    SELECT rule_id, rule_name, target_tier,
           count(*) AS issued,
           count(*) FILTER (status = 'redeemed') AS redeemed,
           100 * redeemed / issued AS redemption_rate_pct,
           coalesce(sum(total::DECIMAL(18, 2)) FILTER (status = 'redeemed'), 0)::DOUBLE AS revenue
    FROM coupons
    JOIN coupon_rules ON rule_id = coupon_rule_id
    LEFT JOIN member_transactions ON transaction_id = redeemed_transaction_id
    GROUP BY rule_id, rule_name, target_tier
)
SELECT *,
       (row_number() OVER by_rate)::INT AS rate_rank,
       (row_number() OVER (ORDER BY revenue DESC, rule_id))::INT AS revenue_rank,
       if(target_tier IS NULL, NULL, count(target_tier) OVER by_rate)::INT AS targeted_rank
FROM funnel WINDOW by_rate AS (ORDER BY redemption_rate_pct DESC, rule_id)
