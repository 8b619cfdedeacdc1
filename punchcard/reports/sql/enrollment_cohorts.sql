WITH members AS (
    SELECT member_id, enrollment_date, date_trunc('month', enrollment_date)::DATE AS cohort_month
    FROM loyalty_members WHERE enrollment_date <= DATE '2026-04-01'
), steps AS (
    SELECT cohort_month, count(*) AS cohort_size,
           unnest(generate_series(0, date_diff('month', cohort_month, DATE '2026-04-01')))::INT
               AS months_since
    FROM members GROUP BY cohort_month
), purchases AS (
    SELECT cohort_month, date_diff('month', cohort_month, transaction_date) AS months_since,
           member_id, total::DECIMAL(18, 2) AS amount
    FROM member_transactions JOIN members USING (member_id)
    WHERE transaction_type = 'purchase'
      AND transaction_date BETWEEN enrollment_date AND DATE '2026-04-01'
)
SELECT cohort_month, months_since, cohort_size, count(member_id) AS purchase_count,
       count(DISTINCT member_id) AS buyers, coalesce(sum(amount), 0)::DOUBLE AS revenue,
       buyers / cohort_size AS buyer_rate,
       coalesce(sum(sum(amount)) OVER (PARTITION BY cohort_month ORDER BY months_since), 0)::DOUBLE
           / cohort_size AS cumulative_revenue_per_member
FROM steps LEFT JOIN purchases USING (cohort_month, months_since)
GROUP BY cohort_month, months_since, cohort_size
