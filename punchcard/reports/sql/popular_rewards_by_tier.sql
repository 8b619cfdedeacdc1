WITH by_rule AS (
    SELECT tier, rule_id, rule_name, campaign_name,
           count(*) AS issued,
           count(*) FILTER (status = 'redeemed') AS redeemed
    FROM coupons
    JOIN coupon_rules ON rule_id = coupon_rule_id
    LEFT JOIN loyalty_members USING (member_id)
    GROUP BY ALL
)
SELECT tier, (row_number() OVER (PARTITION BY tier ORDER BY redeemed DESC, rule_id))::INT AS place,
       * EXCLUDE (tier)
FROM by_rule WHERE redeemed > 0
QUALIFY place <= 5
