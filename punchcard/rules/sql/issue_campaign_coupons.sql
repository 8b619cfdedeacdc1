-- Holds while no earlier coupon has a code of this form; such a code would be padded.
SELECT rule_id, member_id, concat_ws('-', 'PC260401', rule_id, member_id) AS coupon_code,
       DATE '2026-04-01' AS issued_date, DATE '2026-04-01' + valid_days AS expiry_date,
       discount_type, discount_value
FROM coupon_rules
JOIN loyalty_members holder
    ON target_tier IS NULL OR tier = target_tier
    OR target_tier = 'Silver' AND tier IN ('Gold', 'Platinum')
    OR target_tier = 'Gold' AND tier = 'Platinum'
WHERE is_active AND member_status = 'active'
  AND NOT EXISTS (FROM coupons held
                  WHERE held.coupon_rule_id = rule_id AND held.member_id = holder.member_id
                    AND held.status = 'issued'
                    AND (held.expiry_date IS NULL OR held.expiry_date >= '2026-04-01'))
