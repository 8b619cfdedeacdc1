WITH purchases AS (
    SELECT transaction_id, member_id, transaction_date, total::DECIMAL(18, 2) AS paid,
           coalesce(sum(paid) OVER (
               PARTITION BY member_id ORDER BY transaction_date
               RANGE BETWEEN INTERVAL 365 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) AS spend,
           1 + (spend >= 500)::INT + (spend >= 1500)::INT + (spend >= 3000)::INT AS level,
           year(transaction_date) AS year, strftime(transaction_date, '%m-%d') AS day
    FROM member_transactions
    WHERE transaction_type = 'purchase'
      AND member_id IS NOT NULL AND transaction_date IS NOT NULL AND total IS NOT NULL
), rated AS (
    SELECT *, if(year <= 2024, [1, 1, 1.5, 2], [1, 1.5, 2, 3])[level] AS rate,
           year BETWEEN 2023 AND 2025 AND day BETWEEN '11-20' AND '12-05'
           OR year IN (2024, 2025)
              AND (day BETWEEN '03-10' AND '03-24' OR day BETWEEN '06-15' AND '06-30') AS is_bonus
    FROM purchases
)
SELECT transaction_id, member_id, transaction_date, spend::DOUBLE AS prior_spend,
       ['Bronze', 'Silver', 'Gold', 'Platinum'][level] AS tier, rate::DOUBLE AS multiplier,
       greatest(floor(abs(paid) * rate)::BIGINT * if(is_bonus, 2, 1), 1) AS points
FROM rated
