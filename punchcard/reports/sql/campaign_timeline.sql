WITH issued AS (
    SELECT campaign_name, transaction_id, total::DECIMAL(18, 2) AS basket,
           min(issued_date) OVER (PARTITION BY campaign_name) AS started,
           coupons.discount_value::DECIMAL(20, 6) AS face,
           CASE WHEN transaction_id IS NULL THEN NULL
                WHEN coupons.discount_type = 'percentage'
                    THEN face * subtotal::DECIMAL(15, 2) * 0.01
                WHEN coupons.discount_type = 'fixed' THEN face END AS discount
    FROM coupons
    JOIN coupon_rules ON rule_id = coupon_rule_id
    LEFT JOIN member_transactions
        ON transaction_id = if(status = 'redeemed', redeemed_transaction_id, NULL)
)
SELECT date_trunc('month', started)::DATE AS start_month,
       count(DISTINCT [campaign_name]) AS campaigns,
       count(transaction_id) AS redemptions,
       coalesce(sum(discount), 0)::DOUBLE AS spend,
       coalesce(sum(basket), 0)::DOUBLE AS revenue
FROM issued GROUP BY start_month
