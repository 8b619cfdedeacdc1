SELECT member_id,
       count(*) AS entry_count,
       coalesce(sum(points_amount), 0)::BIGINT AS points_balance,
       max(point_id) AS last_point_id,
       first(balance_after ORDER BY point_id DESC)::BIGINT AS reported_balance,
       max(activity_date) AS last_activity_date
FROM member_points WHERE member_id IS NOT NULL
GROUP BY member_id
