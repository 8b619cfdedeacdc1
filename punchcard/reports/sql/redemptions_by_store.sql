WITH redeemed AS (
    SELECT store_id, channel, coupons.member_id, total::DECIMAL(18, 2) AS basket,
           row_number() OVER (PARTITION BY transaction_id) = 1 AS is_first
    FROM coupons JOIN member_transactions ON transaction_id = redeemed_transaction_id
    WHERE status = 'redeemed'
)
SELECT store_id, channel, store_name, region,
       count(*) AS redemptions,
       count(*) FILTER (is_first) AS baskets,
       coalesce(sum(basket) FILTER (is_first), 0)::DOUBLE AS basket_value,
       count(DISTINCT member_id) AS redeeming_members,
       count(*) FILTER (member_id IS NULL) AS anonymous_redemptions
FROM redeemed LEFT JOIN stores USING (store_id)
GROUP BY ALL
