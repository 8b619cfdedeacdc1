SELECT date_trunc('month', activity_date)::DATE AS month, tier, activity_type,
       count(*) AS entry_count,
       count(DISTINCT member_id) AS members,
       coalesce(sum(points_amount), 0)::BIGINT AS points,
       coalesce(sum(abs(points_amount::BIGINT)), 0)::BIGINT AS absolute_points,
       avg(points_amount) AS avg_points,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY month, activity_type) AS tier_share_pct
FROM member_points JOIN loyalty_members USING (member_id)
WHERE activity_date IS NOT NULL
GROUP BY month, tier, activity_type
