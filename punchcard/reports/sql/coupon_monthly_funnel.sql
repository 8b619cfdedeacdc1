WITH ruled AS (
    SELECT coupons.*, if(status = 'redeemed', total, NULL)::DECIMAL(18, 2) AS basket
    FROM coupons
    SEMI JOIN coupon_rules ON rule_id = coupon_rule_id
    LEFT JOIN member_transactions ON transaction_id = redeemed_transaction_id
)
SELECT date_trunc('month', issued_date)::DATE AS issue_month, discount_type,
       count(*) AS issued,
       count(*) FILTER (status = 'redeemed') AS redeemed,
       count(*) FILTER (status = 'expired') AS expired,
       count(*) FILTER (status = 'voided') AS voided,
       100 * redeemed / issued AS redemption_rate_pct,
       avg(discount_value) AS avg_discount_value,
       coalesce(sum(basket), 0)::DOUBLE AS revenue,
       sum(basket)::DOUBLE / count(basket) AS avg_basket,
       avg(redeemed_date - issued_date) FILTER (status = 'redeemed') AS avg_days_to_redeem
FROM ruled GROUP BY issue_month, discount_type
