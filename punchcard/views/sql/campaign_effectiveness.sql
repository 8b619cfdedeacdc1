WITH issued AS (
    SELECT coupon_rule_id AS rule_id, coupon_id, status, total::DECIMAL(18, 2) AS basket
    FROM coupons
    LEFT JOIN member_transactions
        ON transaction_id = if(status = 'redeemed', redeemed_transaction_id, NULL)
)
SELECT rule_id, rule_name, campaign_name, description, discount_type, discount_value, min_purchase,
       valid_days, is_active, target_tier,
       count(coupon_id) AS total_issued,
       count(*) FILTER (status = 'redeemed') AS total_redeemed,
       count(*) FILTER (status = 'expired') AS total_expired,
       count(*) FILTER (status = 'voided') AS total_voided,
       if(total_issued = 0, 0, 100 * total_redeemed / total_issued) AS redemption_rate_pct,
       coalesce(sum(basket), 0)::DOUBLE AS revenue_from_redeemed_transactions,
       sum(basket)::DOUBLE / count(basket) AS avg_transaction_value_at_redemption,
       created_at
FROM coupon_rules LEFT JOIN issued USING (rule_id)
GROUP BY ALL
