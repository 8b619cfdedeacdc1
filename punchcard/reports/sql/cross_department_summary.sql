WITH facts AS (
    SELECT *, date_trunc('quarter', day)::DATE AS quarter_start FROM (
        SELECT transaction_date AS day, transaction_type, total FROM member_transactions
        UNION ALL BY NAME
        SELECT transaction_date AS day, quantity, p.category, line_total
        FROM transaction_items JOIN member_transactions USING (transaction_id)
        JOIN sku_reference p USING (sku) WHERE NOT is_return
        UNION ALL BY NAME SELECT enrollment_date AS day, member_id FROM loyalty_members
        UNION ALL BY NAME SELECT activity_date AS day, activity_type, points_amount FROM member_points
        UNION ALL BY NAME SELECT issued_date AS day, coupon_id, status FROM coupons
        UNION ALL BY NAME SELECT activity_date AS day, activity_id FROM csr_activities
    ) WHERE day IS NOT NULL
), best AS (
    SELECT quarter_start, category AS top_category FROM facts WHERE category IS NOT NULL
    GROUP BY quarter_start, category
    QUALIFY row_number() OVER (
        PARTITION BY quarter_start ORDER BY coalesce(sum(line_total::DECIMAL(18, 2)), 0) DESC, category
    ) = 1
)
SELECT quarter_start,
       coalesce(sum(total::DECIMAL(18, 2)) FILTER (transaction_type = 'purchase'), 0)::DOUBLE AS revenue,
       coalesce(count(*) FILTER (transaction_type = 'return')
           / nullif(count(*) FILTER (transaction_type = 'purchase'), 0), 0) AS return_rate,
       coalesce(sum(quantity), 0)::BIGINT AS units_sold, top_category, count(member_id) AS enrollments,
       coalesce(sum(points_amount) FILTER (activity_type = 'earn'), 0)::BIGINT AS points_earned,
       abs(coalesce(sum(points_amount) FILTER (activity_type = 'redeem'), 0))::BIGINT AS points_redeemed,
       count(coupon_id) AS coupons_issued,
       coalesce(count(*) FILTER (status = 'redeemed') / nullif(coupons_issued, 0), 0) AS redemption_rate,
       count(activity_id) AS service_events
FROM facts LEFT JOIN best USING (quarter_start)
GROUP BY quarter_start, top_category
