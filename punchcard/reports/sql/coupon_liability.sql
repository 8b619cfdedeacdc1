WITH usable AS (
    SELECT discount_type, discount_value, expiry_date - DATE '2026-04-01' AS days_left
    FROM coupons SEMI JOIN coupon_rules ON rule_id = coupon_rule_id
    WHERE status = 'issued' AND days_left >= 0
), ticket AS (
    SELECT sum(total::DECIMAL(18, 2))::DOUBLE / count(total)
    FROM member_transactions WHERE transaction_type = 'purchase'
)
SELECT discount_type,
       count(*) AS outstanding,
       count(*) FILTER (days_left <= 30) AS expiring_30,
       count(*) FILTER (days_left BETWEEN 31 AND 60) AS expiring_60,
       count(*) FILTER (days_left > 60) AS expiring_later,
       coalesce(sum(discount_value::DECIMAL(18, 6)), 0)::DOUBLE AS face_value,
       face_value / nullif(count(discount_value), 0) AS avg_discount_value,
       CASE discount_type
           WHEN 'fixed' THEN face_value
           WHEN 'percentage' THEN outstanding * avg_discount_value / 100 * (FROM ticket)
       END AS liability
FROM usable GROUP BY discount_type
