WITH issued AS (
    SELECT campaign_name, issued_date, expiry_date, transaction_id, total::DECIMAL(18, 2) AS basket,
           coupons.discount_value::DECIMAL(20, 6) AS face,
           CASE WHEN transaction_id IS NULL THEN NULL
                WHEN coupons.discount_type = 'percentage'
                    THEN face * subtotal::DECIMAL(15, 2) * 0.01
                WHEN coupons.discount_type = 'fixed' THEN face
                WHEN coupons.discount_type = 'bogo' THEN 0 END AS discount
    FROM coupons
    JOIN coupon_rules ON rule_id = coupon_rule_id
    LEFT JOIN member_transactions
        ON transaction_id = if(status = 'redeemed', redeemed_transaction_id, NULL)
)
SELECT campaign_name, min(issued_date) AS start_date, max(expiry_date) AS end_date,
       count(transaction_id) AS redemptions,
       coalesce(sum(discount), 0)::DOUBLE AS spend,
       spend / nullif(count(discount), 0) AS avg_discount,
       coalesce(sum(basket), 0)::DOUBLE AS revenue,
       if(spend = 0, 0, 100 * (coalesce(sum(basket), 0) - sum(discount))::DOUBLE / spend)
           AS roi_pct,
       (rank() OVER (ORDER BY roi_pct DESC))::INT AS roi_rank
FROM issued GROUP BY campaign_name
