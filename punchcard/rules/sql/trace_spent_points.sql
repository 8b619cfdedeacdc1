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
    SELECT point_id, member_id, activity_date, spent,
           CASE activity_type WHEN 'redeem' THEN 'redeemed' WHEN 'expire' THEN 'expired'
                ELSE 'adjusted' END AS kind,
           lag(spent, 1, 0) OVER (PARTITION BY member_id ORDER BY point_id) AS spent_before
    FROM spending QUALIFY spent > spent_before
)
SELECT lot.member_id, d.point_id AS deduction_id, lot.point_id AS lot_id, kind,
       (least(d.spent, gained) - greatest(spent_before, gained - lot.points))::BIGINT AS points,
       lot.activity_date AS gained_on, (d.activity_date - lot.activity_date)::INTEGER AS days_held
FROM sums lot JOIN deductions d
    ON d.member_id = lot.member_id AND d.spent > gained - lot.points AND spent_before < gained
WHERE lot.points > 0
