WITH lines AS (
    SELECT transaction_id, sum(line_total::DECIMAL(18, 2)) AS sold
    FROM transaction_items WHERE NOT is_return GROUP BY transaction_id
), cells AS (
    SELECT tier, region,
           count(*) AS total_transactions,
           coalesce(sum(total::DECIMAL(18, 2)) FILTER (transaction_type = 'purchase'), 0)::DOUBLE
               AS total_revenue,
           coalesce(sum(sold), 0)::DOUBLE AS line_revenue
    FROM member_transactions
    LEFT JOIN loyalty_members USING (member_id)
    LEFT JOIN stores USING (store_id)
    LEFT JOIN lines USING (transaction_id)
    WHERE year(transaction_date) = 2025
    GROUP BY tier, region
), widened AS (
    SELECT *,
           (SELECT count(*) FROM loyalty_members
            WHERE tier IS NOT DISTINCT FROM cells.tier) AS total_members,
           (SELECT count(*) FROM coupons LEFT JOIN loyalty_members USING (member_id)
            WHERE tier IS NOT DISTINCT FROM cells.tier) AS coupons_issued,
           (SELECT coalesce(sum(points_amount), 0)::BIGINT
            FROM member_points LEFT JOIN loyalty_members USING (member_id)
            WHERE tier IS NOT DISTINCT FROM cells.tier AND activity_type = 'earn') AS points_earned,
           (SELECT count(*) FROM csr_activities LEFT JOIN loyalty_members USING (member_id)
            WHERE tier IS NOT DISTINCT FROM cells.tier) AS csr_interactions,
           (SELECT count(*) FROM stores
            WHERE region IS NOT DISTINCT FROM cells.region) AS total_stores
    FROM cells
)
SELECT *, if(total_stores = 0, 0, total_revenue / total_stores) AS revenue_per_store FROM widened
