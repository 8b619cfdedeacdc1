WITH visits AS (
    SELECT member_id, DATE '2026-04-01' - max(transaction_date) AS idle
    FROM member_transactions GROUP BY member_id
), ledger AS (
    SELECT member_id, sum(points_amount) AS balance FROM member_points GROUP BY member_id
), active AS (
    SELECT *, year(enrollment_date) AS joined FROM loyalty_members WHERE member_status = 'active'
)
SELECT tier,
       count(*) AS active_members,
       coalesce(sum(balance), 0)::BIGINT AS points_outstanding,
       coalesce((count(*) FILTER (joined = 2026) - count(*) FILTER (joined = 2025))
                / nullif(count(*) FILTER (joined = 2025), 0), 0) AS enrollment_growth,
       avg(idle) AS avg_days_since_visit,
       count(*) FILTER (idle <= 30) AS within_30,
       count(*) FILTER (idle BETWEEN 31 AND 60) AS within_60,
       count(*) FILTER (idle BETWEEN 61 AND 90) AS within_90,
       count(*) FILTER (idle > 90) AS over_90,
       count(*) FILTER (idle IS NULL) AS never_visited
FROM active LEFT JOIN visits USING (member_id) LEFT JOIN ledger USING (member_id)
GROUP BY tier
