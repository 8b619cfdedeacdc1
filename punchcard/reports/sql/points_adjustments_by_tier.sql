SELECT if(grouping(tier) = 1, 'all', 'tier') AS level, tier,
       count(*) AS adjustments,
       100 * count(*) / greatest(max(count(*)) OVER (), 1) AS share_pct,
       coalesce(sum(points_amount), 0)::BIGINT AS net_points,
       avg(points_amount) AS avg_points
FROM member_points JOIN loyalty_members USING (member_id)
WHERE activity_type = 'adjust'
GROUP BY ROLLUP (tier)
