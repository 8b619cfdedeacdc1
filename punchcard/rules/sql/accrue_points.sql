SELECT transaction_id, member_id, transaction_date AS activity_date,
       coalesce(year(transaction_date) IN (2023, 2024, 2025)
                    AND strftime(transaction_date, '%m-%d') BETWEEN '11-20' AND '12-05'
                OR year(transaction_date) IN (2024, 2025)
                    AND (strftime(transaction_date, '%m-%d') BETWEEN '03-10' AND '03-24'
                         OR strftime(transaction_date, '%m-%d') BETWEEN '06-15' AND '06-30'),
                false) AS doubled,
       greatest(floor(abs(total)::DECIMAL(18, 2)
                      * CASE tier WHEN 'Gold' THEN 1.5 WHEN 'Platinum' THEN 2 ELSE 1 END)::BIGINT
                * if(doubled, 2, 1), 1) AS points
FROM member_transactions JOIN loyalty_members USING (member_id)
WHERE transaction_type = 'purchase' AND total IS NOT NULL
