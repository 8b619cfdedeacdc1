WITH ledger AS (
    SELECT member_id,
           sum(points_amount) AS balance,
           sum(points_amount) FILTER (points_amount > 0) AS gained,
           -sum(points_amount) FILTER (points_amount < 0) AS spent
    FROM member_points GROUP BY member_id
), sales AS (
    SELECT member_id,
           count(*) AS visits,
           sum(if(transaction_type = 'purchase', total, 0)::DECIMAL(18, 2)) AS spend,
           min(transaction_date) AS first_visit,
           max(transaction_date) AS last_visit
    FROM member_transactions GROUP BY member_id
)
SELECT member_id, first_name, last_name, first_name || ' ' || last_name AS full_name, email, phone,
       enrollment_date, enrollment_source, member_status, tier, opt_in_email, opt_in_sms,
       diy_account_id,
       coalesce(balance, 0)::BIGINT AS current_points_balance,
       coalesce(gained, 0)::BIGINT AS lifetime_points_earned,
       coalesce(spent, 0)::BIGINT AS lifetime_points_redeemed,
       coalesce(visits, 0) AS total_transactions,
       spend::DOUBLE AS total_spend,
       first_visit AS first_purchase_date, last_visit AS last_purchase_date, created_at, updated_at
FROM loyalty_members LEFT JOIN ledger USING (member_id) LEFT JOIN sales USING (member_id)
