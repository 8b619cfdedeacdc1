WITH summed AS (
    SELECT *, sum(coalesce(points_amount, 0)) OVER (PARTITION BY member_id ORDER BY point_id)
        AS plain
    FROM member_points WHERE member_id IS NOT NULL
), floored AS (
    SELECT *, plain - least(0, min(plain) OVER (PARTITION BY member_id ORDER BY point_id))
        AS balance
    FROM summed
)
SELECT point_id, member_id, balance::BIGINT AS running_balance,
       lag(balance, 1, 0) OVER (PARTITION BY member_id ORDER BY point_id)
           + coalesce(points_amount, 0) < 0 AS was_floored,
       (balance_after - balance)::BIGINT AS drift
FROM floored
