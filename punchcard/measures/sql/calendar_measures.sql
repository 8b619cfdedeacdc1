WITH dated AS (
    SELECT *, year(transaction_date)::INT AS year,
           date_trunc('quarter', transaction_date)::DATE AS quarter,
           date_trunc('month', transaction_date)::DATE AS month
    FROM member_transactions
)
SELECT CASE grouping(year, quarter, month, transaction_date)
           WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'quarter' WHEN 7 THEN 'year' ELSE 'all'
       END AS level,
       year, quarter, month, transaction_date,
       count(*) AS total_transactions,
       coalesce(sum(total::DECIMAL(18, 2)) FILTER (transaction_type = 'purchase'), 0)::DOUBLE
           AS total_revenue,
       coalesce(count(*) FILTER (transaction_type = 'return')
                / nullif(count(*) FILTER (transaction_type = 'purchase'), 0), 0) AS return_rate,
       count(DISTINCT member_id) AS unique_transacting_members
FROM dated
GROUP BY ROLLUP (year, quarter, month, transaction_date)
