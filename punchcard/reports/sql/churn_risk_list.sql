WITH sales AS (
    SELECT member_id, max(transaction_date) AS last_visit,
           sum(if(transaction_type = 'purchase', total, 0)::DECIMAL(18, 2)) AS spend
    FROM member_transactions GROUP BY member_id
), ledger AS (
    SELECT member_id, sum(points_amount) AS balance FROM member_points GROUP BY member_id
)
SELECT member_id, first_name || ' ' || last_name AS full_name, tier,
       spend::DOUBLE AS total_spend,
       last_visit AS last_purchase_date,
       coalesce(DATE '2026-04-01' - last_visit, 999999)::INT AS days_since_last_purchase,
       coalesce(balance, 0)::BIGINT AS points_balance,
       row_number() OVER (ORDER BY spend DESC NULLS LAST, member_id) AS priority
FROM loyalty_members LEFT JOIN sales USING (member_id) LEFT JOIN ledger USING (member_id)
WHERE member_status = 'active' AND days_since_last_purchase > 180
