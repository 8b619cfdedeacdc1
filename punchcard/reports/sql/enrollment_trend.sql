WITH enrolled AS (
    SELECT tier, enrollment_source, date_trunc('month', enrollment_date)::DATE AS joined
    FROM loyalty_members WHERE enrollment_date IS NOT NULL
), seen AS (
    SELECT *,
           unnest((SELECT generate_series(min(joined), max(joined), INTERVAL 1 MONTH)
                   FROM enrolled))::DATE AS month
    FROM enrolled
)
SELECT tier, enrollment_source, month,
       count(*) FILTER (joined = month) AS enrollments,
       count(*) FILTER (joined <= month) AS cumulative_enrollments
FROM seen GROUP BY ALL
