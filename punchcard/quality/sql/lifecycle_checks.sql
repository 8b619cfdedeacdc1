WITH months AS (
    SELECT count(*) AS visits FROM member_transactions
    WHERE transaction_date IS NOT NULL GROUP BY month(transaction_date)
), active AS (
    SELECT DATE '2026-04-01' - max(transaction_date) AS idle
    FROM loyalty_members LEFT JOIN member_transactions USING (member_id)
    WHERE member_status = 'active' GROUP BY member_id
), results (check_name, metric, threshold) AS (
    SELECT 'seasonality', coalesce(100 * stddev_samp(visits) / avg(visits), 0), 10 FROM months
    UNION ALL SELECT 'churn_candidates', count(*) FILTER (idle > 180), 0 FROM active
    UNION ALL
    SELECT 'member_recency', 100 * count(*) FILTER (idle <= 180) / greatest(count(*), 1), 50
    FROM active
)
SELECT check_name, metric, if(metric > threshold, 'PASS', 'FAIL') AS status FROM results
