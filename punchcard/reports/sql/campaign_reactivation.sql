WITH judged AS (
    SELECT campaign_name, member_id, status,
           issued_date - (SELECT max(transaction_date) FROM member_transactions t
                          WHERE t.member_id = c.member_id AND transaction_date < issued_date) AS idle,
           (SELECT min(transaction_date) FROM member_transactions t
            WHERE t.member_id = c.member_id AND transaction_type = 'purchase'
              AND transaction_date BETWEEN issued_date AND expiry_date) - issued_date AS waited
    FROM coupons c JOIN coupon_rules ON rule_id = coupon_rule_id
    SEMI JOIN loyalty_members USING (member_id)
    WHERE issued_date IS NOT NULL AND expiry_date IS NOT NULL
)
SELECT campaign_name,
       CASE WHEN idle IS NULL THEN 'new' WHEN idle > 180 THEN 'dormant' ELSE 'recent' END AS segment,
       count(*) AS issued, count(*) FILTER (status = 'redeemed') AS redeemed, count(waited) AS answered,
       count(DISTINCT member_id) AS members,
       count(DISTINCT member_id) FILTER (waited IS NOT NULL) AS answering_members,
       answered / issued AS response_rate, avg(waited) AS avg_days_to_purchase
FROM judged GROUP BY campaign_name, segment
