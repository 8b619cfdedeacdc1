WITH arrivals AS (
    SELECT (max(transaction_date) OVER (PARTITION BY store_id ORDER BY created_at, transaction_id)
               - transaction_date)::INTEGER AS delay_days,
           if(transaction_type = 'purchase', total::DECIMAL(18, 2), NULL) AS revenue
    FROM member_transactions
    WHERE store_id IS NOT NULL AND transaction_date IS NOT NULL AND created_at IS NOT NULL
)
SELECT delay_days, count(*) AS rows_gained,
       coalesce(sum(count(*)) OVER longer, 0)::BIGINT AS late_rows,
       coalesce(sum(count(*)) OVER longer, 0) / sum(count(*)) OVER () AS late_share,
       coalesce(sum(sum(revenue)) OVER longer, 0)::DOUBLE AS late_revenue
FROM arrivals GROUP BY 1
WINDOW longer AS (ORDER BY delay_days DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
