WITH accounts AS (
    SELECT member_id, first(balance_after ORDER BY point_id DESC) AS balance
    FROM member_points GROUP BY member_id
), activity AS (
    SELECT member_id, max(day) AS last_activity_date
    FROM (SELECT member_id, activity_date AS day FROM member_points
          UNION ALL SELECT member_id, transaction_date FROM member_transactions)
    GROUP BY member_id
)
SELECT member_id,
       (SELECT max(point_id) FROM member_points) + row_number() OVER (ORDER BY member_id)
           AS point_id,
       DATE '2026-04-01' AS activity_date, 'expire' AS activity_type, -balance AS points_amount,
       0 AS balance_after, last_activity_date
FROM accounts JOIN activity USING (member_id)
WHERE balance > 0 AND last_activity_date <= '2025-04-01'
