WITH stacked AS (
    SELECT campaign_name, rule_id, discount_value FROM coupon_rules
    UNION ALL BY NAME
    SELECT campaign_name, coupon_id, status, coupons.member_id, total::DECIMAL(18, 2) AS basket
    FROM coupons
    JOIN coupon_rules ON rule_id = coupon_rule_id
    LEFT JOIN member_transactions ON transaction_id = redeemed_transaction_id
)
SELECT campaign_name,
       count(rule_id) AS rule_count,
       avg(discount_value) AS avg_discount_value,
       count(coupon_id) AS issued,
       count(*) FILTER (status = 'redeemed') AS redeemed,
       count(*) FILTER (status = 'expired') AS expired,
       count(*) FILTER (status = 'voided') AS voided,
       count(*) FILTER (status = 'issued') AS outstanding,
       redeemed / greatest(issued, 1) AS redemption_rate,
       sum(redeemed) OVER () / greatest(sum(issued) OVER (), 1) AS programme_rate,
       coalesce(sum(basket) FILTER (status = 'redeemed'), 0)::DOUBLE AS revenue,
       count(DISTINCT member_id) FILTER (status = 'redeemed') AS redeeming_members
FROM stacked GROUP BY campaign_name
