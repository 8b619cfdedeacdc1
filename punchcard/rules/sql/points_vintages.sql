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
), moves AS (
    SELECT lot.activity_date AS gained_on, kind, d.activity_date - lot.activity_date AS days_held,
           least(d.spent, gained) - greatest(spent_before, gained - points) AS moved
    FROM sums lot JOIN deductions d
        ON d.member_id = lot.member_id AND d.spent > gained - points AND spent_before < gained
    WHERE points > 0
    UNION ALL SELECT activity_date, 'gained', NULL, points FROM sums WHERE points > 0
), months AS (
    SELECT date_trunc('month', gained_on)::DATE AS month,
           sum(if(kind = 'gained', moved, 0))::BIGINT AS gained,
           sum(if(kind = 'redeemed', moved, 0))::BIGINT AS redeemed,
           sum(if(kind = 'expired', moved, 0))::BIGINT AS expired,
           sum(if(kind = 'adjusted', moved, 0))::BIGINT AS adjusted,
           sum(moved * days_held) FILTER (kind = 'redeemed')
               / sum(moved) FILTER (kind = 'redeemed' AND days_held IS NOT NULL) AS avg_days_to_redeem
    FROM moves GROUP BY 1
)
SELECT *, gained - redeemed - expired - adjusted AS outstanding,
       100 * (expired / nullif(redeemed + expired, 0)) AS breakage_pct
FROM months
