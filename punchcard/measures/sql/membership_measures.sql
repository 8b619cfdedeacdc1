WITH sales AS (
    SELECT member_id,
           max(transaction_date) AS last_visit,
           sum(total::DECIMAL(18, 2)) FILTER (transaction_type = 'purchase') AS spend
    FROM member_transactions GROUP BY member_id
)
SELECT if(grouping(tier) = 1, 'all', 'tier') AS level, tier,
       count(*) AS total_members,
       count(*) FILTER (member_status = 'active') AS active_members,
       count(*) FILTER (strftime(enrollment_date, '%Y-%m') = '2026-04') AS new_members_this_month,
       count(*) FILTER (DATE '2026-04-01' - last_visit > 180) AS churn_risk_members,
       count(*) FILTER (opt_in_email) / greatest(count(*), 1) AS email_opt_in_rate,
       count(*) FILTER (opt_in_sms) / greatest(count(*), 1) AS sms_opt_in_rate,
       sum(spend)::DOUBLE / count(spend) AS avg_lifetime_spend
FROM loyalty_members LEFT JOIN sales USING (member_id)
GROUP BY ROLLUP (tier)
