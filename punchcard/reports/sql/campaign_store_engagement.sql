WITH ranked AS (
    SELECT store_id, count(DISTINCT member_id) AS store_members, row_number() OVER (
        ORDER BY coalesce(sum(total::DECIMAL(18, 2)) FILTER (transaction_type = 'purchase'), 0) DESC,
                 store_id
    )::INT AS store_rank
    FROM stores LEFT JOIN member_transactions USING (store_id) GROUP BY store_id
), used AS (
    SELECT t.store_id AS outlet, campaign_name AS campaign, transaction_id, t.member_id, total,
           count(*) AS coupons
    FROM coupons JOIN coupon_rules ON rule_id = coupon_rule_id
    JOIN member_transactions t ON transaction_id = redeemed_transaction_id
    WHERE status = 'redeemed' GROUP BY ALL
)
SELECT store_id, campaign_name, store_rank, coalesce(sum(coupons), 0)::BIGINT AS redemptions,
       count(transaction_id) AS baskets, coalesce(sum(total::DECIMAL(18, 2)), 0)::DOUBLE AS basket_value,
       store_members, count(DISTINCT member_id) AS engaged_members,
       coalesce(engaged_members / nullif(store_members, 0), 0) AS engagement_rate
FROM ranked CROSS JOIN (SELECT DISTINCT campaign_name FROM coupon_rules)
LEFT JOIN used ON outlet = store_id AND campaign IS NOT DISTINCT FROM campaign_name
GROUP BY store_id, campaign_name, store_rank, store_members
