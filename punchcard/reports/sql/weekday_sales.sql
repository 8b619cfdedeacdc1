WITH days AS (
    SELECT region, isodow(transaction_date)::INT AS weekday, count(*) AS transaction_count,
           coalesce(sum(round(total * 100)::BIGINT) FILTER (transaction_type = 'purchase'), 0)
               AS cents
    FROM member_transactions JOIN loyalty_members USING (member_id) JOIN stores USING (store_id)
    WHERE transaction_date IS NOT NULL GROUP BY ALL
)
SELECT region, weekday, weekday > 5 AS is_weekend, transaction_count, cents / 100 AS revenue,
       coalesce(100 * sum(if(weekday > 5, cents, 0)) OVER regional
                / nullif(sum(cents) OVER regional, 0), 0) AS weekend_share_pct
FROM days WINDOW regional AS (PARTITION BY region)
