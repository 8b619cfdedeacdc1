WITH seasons (window_name, opens, closes) AS (
    VALUES ('january', '01-01', '01-31'), ('spring', '03-01', '04-30'),
           ('summer', '06-01', '07-31'), ('late_summer', '08-01', '09-15'),
           ('year_end', '11-15', '12-31'), ('all_year', '01-01', '12-31')
), calendar AS (
    SELECT unnest(generate_series(DATE '2023-01-01', DATE '2026-04-01', INTERVAL 1 DAY))::DATE
        AS day
), sales AS (
    SELECT transaction_date AS day, count(*) AS purchases, sum(total::DECIMAL(18, 2)) AS paid
    FROM member_transactions WHERE transaction_type = 'purchase' GROUP BY day
), issued AS (
    SELECT issued_date AS day, count(*) AS given FROM coupons GROUP BY day
)
SELECT window_name, year(day)::INT AS window_year, min(day) AS start_date, max(day) AS end_date,
       coalesce(sum(purchases), 0)::BIGINT AS purchase_count,
       coalesce(sum(paid), 0)::DOUBLE AS revenue,
       coalesce(sum(given), 0)::BIGINT AS coupons_issued
FROM calendar
JOIN seasons ON strftime(day, '%m-%d') BETWEEN opens AND closes
LEFT JOIN sales USING (day) LEFT JOIN issued USING (day)
GROUP BY window_name, window_year
