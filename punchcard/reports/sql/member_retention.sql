WITH bought AS (
    SELECT DISTINCT member_id, date_trunc('quarter', transaction_date)::DATE AS quarter_start
    FROM member_transactions
    WHERE transaction_type = 'purchase' AND member_id IS NOT NULL AND transaction_date IS NOT NULL
), gaps AS (
    SELECT quarter_start,
           date_diff('quarter', lag(quarter_start) OVER history, quarter_start) AS since_last,
           date_diff('quarter', quarter_start, lead(quarter_start) OVER history) AS until_next
    FROM bought WINDOW history AS (PARTITION BY member_id ORDER BY quarter_start)
)
SELECT quarter_start,
       count(*) AS buyers,
       count(*) FILTER (since_last IS NULL) AS new_buyers,
       count(*) FILTER (since_last > 1) AS reactivated_buyers,
       if(quarter_start < max(quarter_start) OVER (), count(*) FILTER (until_next = 1), NULL)
           AS retained_buyers,
       retained_buyers / buyers AS retention_rate
FROM gaps GROUP BY quarter_start
