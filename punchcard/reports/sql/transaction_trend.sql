SELECT region, date_trunc('week', transaction_date)::DATE AS period_start,
       count(*) AS transaction_count,
       sum(total::DECIMAL(18, 2))::DOUBLE / count(total) AS avg_value,
       coalesce(sum(total::DECIMAL(18, 2)) FILTER (transaction_type = 'purchase'), 0)::DOUBLE
           AS revenue
FROM member_transactions JOIN loyalty_members USING (member_id) JOIN stores USING (store_id)
WHERE transaction_date IS NOT NULL
GROUP BY ALL
