WITH sums AS (
    SELECT point_id, member_id, activity_date, activity_type, points_amount::BIGINT AS points,
           sum(greatest(points_amount, 0)) OVER account AS gained,
           sum(points_amount) OVER account AS plain
    FROM member_points WHERE member_id IS NOT NULL AND points_amount <> 0
    WINDOW account AS (PARTITION BY member_id ORDER BY point_id)
), spending AS (
    SELECT *, gained - plain + least(0, min(plain) OVER (PARTITION BY member_id ORDER BY point_id))
                  AS spent
    FROM sums
), deductions AS (
    SELECT member_id, activity_type, spent,
           lag(spent, 1, 0) OVER (PARTITION BY member_id ORDER BY point_id) AS spent_before
    FROM spending QUALIFY spent > spent_before
), matches AS (
    SELECT point_id, lot.member_id, points, activity_date > DATE '2026-03-02' AS is_held,
           d.activity_type,
           if(d.spent IS NULL, 0, least(d.spent, gained) - greatest(spent_before, gained - points))
               AS taken
    FROM sums lot LEFT JOIN deductions d
        ON d.member_id = lot.member_id AND d.spent > gained - points AND spent_before < gained
    WHERE points > 0
)
SELECT point_id, member_id, points,
       sum(if(activity_type = 'redeem', taken, 0))::BIGINT AS redeemed,
       sum(if(activity_type = 'expire', taken, 0))::BIGINT AS expired,
       sum(if(activity_type IN ('redeem', 'expire'), 0, taken))::BIGINT AS adjusted,
       if(is_held, points - sum(taken), 0)::BIGINT AS pending,
       if(is_held, 0, points - sum(taken))::BIGINT AS redeemable
FROM matches GROUP BY point_id, member_id, points, is_held
