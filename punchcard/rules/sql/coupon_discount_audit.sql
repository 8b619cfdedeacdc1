SELECT coupon_id, transaction_id,
       CASE coupons.discount_type
           WHEN 'percentage' THEN
               (coupons.discount_value::DECIMAL(20, 6) * subtotal::DECIMAL(15, 2) * 0.01)::DOUBLE
           WHEN 'fixed' THEN coupons.discount_value
           WHEN 'bogo' THEN 0
       END AS discount_amount,
       (subtotal < min_purchase) IS TRUE AS below_minimum,
       (redeemed_date > expiry_date) IS TRUE AS after_expiry,
       (coupons.member_id <> member_transactions.member_id) IS TRUE AS other_member,
       (transaction_type = 'return') IS TRUE AS on_return
FROM coupons
JOIN member_transactions ON transaction_id = redeemed_transaction_id
LEFT JOIN coupon_rules ON rule_id = coupon_rule_id
WHERE status = 'redeemed'
