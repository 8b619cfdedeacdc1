WITH by_rule AS (
    SELECT tier, campaign_name, rule_id,
           count(*) AS given,
           count(*) FILTER (status = 'redeemed') AS used
    FROM coupons
    JOIN coupon_rules ON rule_id = coupon_rule_id
    LEFT JOIN loyalty_members USING (member_id)
    GROUP BY ALL
)
SELECT tier, campaign_name,
       sum(given)::BIGINT AS issued,
       sum(used)::BIGINT AS redeemed,
       100 * redeemed / issued AS redemption_rate_pct,
       first(rule_id ORDER BY used DESC, rule_id) FILTER (used > 0) AS top_rule_id,
       nullif(max(used), 0) AS top_rule_redeemed,
       (rank() OVER (PARTITION BY tier ORDER BY redeemed DESC))::INT AS campaign_rank
FROM by_rule GROUP BY tier, campaign_name
