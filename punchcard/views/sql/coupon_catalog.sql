SELECT coupon_id, coupon_code, member_id, first_name || ' ' || last_name AS member_name, rule_name,
       description AS rule_description, issued_date, expiry_date, status, redeemed_date,
       redeemed_transaction_id, coupons.discount_type, coupons.discount_value, source_system,
       min_purchase
FROM coupons
JOIN coupon_rules ON rule_id = coupon_rule_id
LEFT JOIN loyalty_members USING (member_id)
