WITH served AS (
    SELECT *, count(*) OVER (PARTITION BY csr_id, activity_type) AS of_type
    FROM csr_activities SEMI JOIN loyalty_members USING (member_id)
)
SELECT csr_id, csr_name, department,
       count(*) AS activity_count,
       count(*) FILTER (activity_date >= '2026-03-01') AS recent_count,
       count(*) FILTER (activity_type = 'enrollment') AS enrollments,
       count(*) FILTER (activity_type = 'status_change') AS status_changes,
       count(*) FILTER (activity_type = 'coupon_adjust') AS coupon_adjusts,
       count(*) FILTER (activity_type = 'tier_override') AS tier_overrides,
       any_value(activity_type ORDER BY of_type DESC, activity_type) AS top_type,
       count(activity_date) / nullif(count(DISTINCT activity_date), 0) AS per_active_day,
       max(activity_date) AS last_activity_date,
       (rank() OVER (ORDER BY count(*) DESC))::INT AS volume_rank,
       avg(count(*)) OVER () AS team_mean
FROM served JOIN csr USING (csr_id)
GROUP BY csr_id, csr_name, department
