WITH calendar AS (
    SELECT unnest(generate_series(min(transaction_date), max(transaction_date),
                                  INTERVAL 1 DAY))::DATE AS day
    FROM member_transactions
), daily AS (
    SELECT day,
           count(transaction_id) AS transaction_count,
           sum(total::DECIMAL(18, 2))::DOUBLE / count(total) AS avg_value,
           coalesce(sum(total::DECIMAL(18, 2)) FILTER (transaction_type = 'purchase'), 0) AS paid
    FROM calendar LEFT JOIN member_transactions ON transaction_date = day GROUP BY day
)
SELECT day AS calendar_date, transaction_count, avg_value, paid::DOUBLE AS revenue,
       (sum(paid) OVER (PARTITION BY year(day), month(day) ORDER BY day))::DOUBLE AS revenue_mtd,
       (sum(paid) OVER (PARTITION BY year(day), quarter(day) ORDER BY day))::DOUBLE AS revenue_qtd,
       (sum(paid) OVER (PARTITION BY year(day) ORDER BY day))::DOUBLE AS revenue_ytd
FROM daily
