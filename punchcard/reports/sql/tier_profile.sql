WITH sales AS (
    SELECT member_id, count(*) AS visits,
           sum(if(transaction_type = 'purchase', total, 0)::DECIMAL(18, 2)) AS spend
    FROM member_transactions GROUP BY member_id
), ledger AS (
    SELECT member_id, sum(points_amount) AS balance FROM member_points GROUP BY member_id
), held AS (
    SELECT member_id, 100 * count(*) FILTER (status = 'redeemed') / count(*) AS redeemed_pct
    FROM coupons GROUP BY member_id
), active AS (
    SELECT *, opt_in_email IS TRUE AS by_email, opt_in_sms IS TRUE AS by_sms,
           count(*) OVER () AS everyone
    FROM loyalty_members WHERE member_status = 'active'
)
SELECT tier,
       count(*) AS members,
       ((2000 * count(*) + everyone) // (2 * everyone)) / 10 AS share_pct,
       (MAP {'Bronze': 60, 'Silver': 25, 'Gold': 10, 'Platinum': 5})[tier]::DOUBLE AS target_pct,
       sum(spend)::DOUBLE / count(spend) AS avg_spend,
       avg(coalesce(visits, 0)) AS avg_transactions,
       avg(coalesce(balance, 0)) AS avg_points,
       avg(coalesce(redeemed_pct, 0)) AS avg_redemption_pct,
       count(*) FILTER (by_email) AS email_members,
       count(*) FILTER (by_sms) AS sms_members,
       count(*) FILTER (by_email AND by_sms) AS both_members,
       count(*) FILTER (NOT by_email AND NOT by_sms) AS neither_members
FROM active
LEFT JOIN sales USING (member_id)
LEFT JOIN ledger USING (member_id)
LEFT JOIN held USING (member_id)
GROUP BY tier, everyone
