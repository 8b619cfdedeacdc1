WITH ledger AS (
    SELECT member_id,
           coalesce(sum(points_amount), 0) AS balance,
           coalesce(sum(points_amount) FILTER (points_amount > 0), 0) AS gained,
           coalesce(-sum(points_amount) FILTER (points_amount < 0), 0) AS spent
    FROM member_points GROUP BY member_id
), sales AS (
    SELECT member_id,
           count(*) AS visits,
           sum(if(transaction_type = 'purchase', total, 0)::DECIMAL(18, 2))::DOUBLE AS spend,
           count(total) FILTER (transaction_type = 'purchase') AS priced,
           max(transaction_date) AS last_visit
    FROM member_transactions GROUP BY member_id
), channels AS (
    SELECT member_id, channel FROM member_transactions GROUP BY member_id, channel
    WINDOW most_used AS (PARTITION BY member_id ORDER BY count(*) DESC, channel NULLS LAST)
    QUALIFY row_number() OVER most_used = 1
), held AS (
    SELECT member_id, count(*) AS issued, count(*) FILTER (status = 'redeemed') AS redeemed
    FROM coupons GROUP BY member_id
)
SELECT member_id, first_name || ' ' || last_name AS full_name, tier, member_status, enrollment_date,
       coalesce(visits, 0) AS transaction_count,
       spend AS total_spend,
       spend / nullif(priced, 0) AS avg_spend_per_transaction,
       last_visit AS last_purchase_date,
       coalesce(DATE '2026-04-01' - last_visit, 999999)::INT AS days_since_last_purchase,
       coalesce(gained, 0)::BIGINT AS total_points_earned,
       coalesce(spent, 0)::BIGINT AS total_points_redeemed,
       coalesce(balance, 0)::BIGINT AS points_balance,
       if(spend <> 0, gained / spend, 0) AS points_earn_rate,
       coalesce(issued, 0) AS coupons_issued,
       coalesce(redeemed, 0) AS coupons_redeemed,
       coalesce(100 * redeemed / issued, 0) AS coupon_redemption_rate_pct,
       channel AS preferred_channel
FROM loyalty_members
LEFT JOIN sales USING (member_id)
LEFT JOIN channels USING (member_id)
LEFT JOIN ledger USING (member_id)
LEFT JOIN held USING (member_id)
