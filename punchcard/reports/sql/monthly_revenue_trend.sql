WITH sales AS (
    SELECT region, date_trunc('month', transaction_date)::DATE AS month, transaction_id,
           round(total * 100)::BIGINT AS cents
    FROM member_transactions JOIN loyalty_members USING (member_id) JOIN stores USING (store_id)
    WHERE transaction_type = 'purchase' AND transaction_date IS NOT NULL
), grid AS (
    SELECT region,
           unnest((SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH)
                   FROM sales))::DATE AS month
    FROM (SELECT DISTINCT region FROM sales)
), monthly AS (
    SELECT region, month, count(transaction_id) AS purchase_count, coalesce(sum(cents), 0) AS paid
    FROM (FROM sales UNION ALL BY NAME FROM grid) GROUP BY region, month
)
SELECT region, month, purchase_count, paid / 100 AS revenue,
       100 * (paid - lag(paid, 1) OVER trend) / nullif(lag(paid, 1) OVER trend, 0) AS mom_pct,
       100 * (paid - lag(paid, 12) OVER trend) / nullif(lag(paid, 12) OVER trend, 0) AS yoy_pct
FROM monthly WINDOW trend AS (PARTITION BY region ORDER BY month)
