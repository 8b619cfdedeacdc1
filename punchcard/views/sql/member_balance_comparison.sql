SELECT member_id, tier,
       first(balance_after ORDER BY activity_date DESC NULLS LAST, point_id DESC)::BIGINT
           AS balance_by_date,
       first(balance_after ORDER BY point_id DESC)::BIGINT AS balance_by_id,
       coalesce(sum(points_amount), 0)::BIGINT AS balance_by_sum,
       balance_by_date IS DISTINCT FROM balance_by_id AS order_matters
FROM loyalty_members LEFT JOIN member_points USING (member_id)
GROUP BY member_id, tier
