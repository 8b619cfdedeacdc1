WITH entries AS (
    SELECT member_id, tier, point_id, balance_after, date_trunc('month', activity_date)::DATE AS dated
    FROM member_points LEFT JOIN loyalty_members USING (member_id)
    WHERE member_id IS NOT NULL AND activity_date IS NOT NULL
), months AS (
    SELECT unnest(generate_series(min(dated), max(dated), INTERVAL 1 MONTH))::DATE AS month
    FROM entries
), balances AS (
    SELECT month, tier,
           coalesce(arg_max(coalesce(balance_after, 0), point_id) FILTER (dated <= month), 0) AS balance
    FROM entries, months GROUP BY month, tier, member_id
)
SELECT month, tier, count(*) FILTER (balance > 0) AS holders, sum(balance)::BIGINT AS points,
       points * 0.01::DOUBLE AS liability,
       points - lag(points) OVER (PARTITION BY tier ORDER BY month) AS points_change
FROM balances GROUP BY month, tier
