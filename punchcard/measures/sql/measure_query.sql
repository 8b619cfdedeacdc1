WITH of_members AS (
    SELECT tier,
           count(*) AS members,
           count(*) FILTER (member_status = 'active') AS active,
           count(*) FILTER (strftime(enrollment_date, '%Y-%m') = '2026-04') AS joined,
           count(*) FILTER (DATE '2026-04-01' - last_visit > 180) AS at_risk,
           count(*) FILTER (opt_in_email) / count(*) AS by_email,
           count(*) FILTER (opt_in_sms) / count(*) AS by_sms,
           sum(spend)::DOUBLE / count(spend) AS mean_spend
    FROM loyalty_members
    LEFT JOIN (SELECT member_id, max(transaction_date) AS last_visit,
                      sum(total::DECIMAL(18, 2)) FILTER (transaction_type = 'purchase') AS spend
               FROM member_transactions GROUP BY member_id) USING (member_id)
    GROUP BY tier
), of_sales AS (
    SELECT tier,
           (sum(total::DECIMAL(18, 2)) FILTER (transaction_type = 'purchase'))::DOUBLE AS paid,
           count(*) AS visits,
           sum(total::DECIMAL(18, 2))::DOUBLE / count(total) AS mean_total,
           count(*) FILTER (transaction_type = 'purchase') AS bought,
           count(*) FILTER (transaction_type = 'return') AS returned,
           avg(item_count) AS mean_items,
           count(DISTINCT member_id) AS shoppers
    FROM member_transactions LEFT JOIN loyalty_members USING (member_id) GROUP BY tier
), of_lines AS (
    SELECT tier,
           count(*) AS lines,
           (sum(amount) FILTER (NOT is_return))::DOUBLE AS sold,
           sum(amount)::DOUBLE AS net,
           (sum(amount) FILTER (NOT is_return AND is_bonus_eligible))::DOUBLE AS bonus,
           net / count(amount) AS mean_line,
           sum(quantity) FILTER (NOT is_return) AS units_sold,
           sum(quantity) AS units_moved,
           count(DISTINCT sku) AS skus
    FROM (SELECT *, line_total::DECIMAL(18, 2) AS amount FROM transaction_items)
    LEFT JOIN sku_reference USING (sku)
    LEFT JOIN member_transactions USING (transaction_id)
    LEFT JOIN loyalty_members USING (member_id)
    GROUP BY tier
), of_coupons AS (
    SELECT tier, count(*) AS issued, histogram(status) AS by_status
    FROM coupons LEFT JOIN loyalty_members USING (member_id) GROUP BY tier
), accounts AS (
    SELECT member_id,
           first(balance_after ORDER BY point_id DESC) FILTER (member_id IS NOT NULL) AS latest,
           max(balance_after) FILTER (member_id IS NOT NULL) AS peak,
           sum(points_amount) FILTER (activity_type = 'earn') AS gained,
           sum(points_amount) FILTER (activity_type = 'redeem') AS spent
    FROM member_points GROUP BY member_id
), of_ledger AS (
    SELECT tier, sum(latest) AS held, avg(peak) AS mean_peak, avg(latest) AS mean_latest,
           sum(gained) AS earned, abs(sum(spent)) AS redeemed
    FROM accounts LEFT JOIN loyalty_members USING (member_id) GROUP BY tier
), of_service AS (
    SELECT tier, count(*) AS served,
           count(*) FILTER (strftime(activity_date, '%Y-%m') = '2026-04') AS served_lately
    FROM csr_activities LEFT JOIN loyalty_members USING (member_id) GROUP BY tier
), together AS (
    SELECT tier, any_value(COLUMNS(* EXCLUDE (tier)))
    FROM (FROM of_members UNION ALL BY NAME FROM of_sales UNION ALL BY NAME FROM of_lines
          UNION ALL BY NAME FROM of_coupons UNION ALL BY NAME FROM of_ledger
          UNION ALL BY NAME FROM of_service)
    GROUP BY tier
)
SELECT tier,
       coalesce(members, 0) AS total_members,
       coalesce(active, 0) AS active_members,
       coalesce(joined, 0) AS new_members_this_month,
       coalesce(at_risk, 0) AS churn_risk_members,
       coalesce(by_email, 0) AS email_opt_in_rate,
       coalesce(by_sms, 0) AS sms_opt_in_rate,
       mean_spend AS avg_lifetime_spend,
       coalesce(paid, 0) AS total_revenue,
       coalesce(visits, 0) AS total_transactions,
       mean_total AS avg_transaction_value,
       coalesce(bought, 0) AS purchase_count,
       coalesce(returned, 0) AS return_count,
       coalesce(returned / nullif(bought, 0), 0) AS return_rate,
       mean_items AS avg_items_per_transaction,
       coalesce(shoppers, 0) AS unique_transacting_members,
       (SELECT count(*) FROM stores) AS total_stores,
       coalesce(paid / (SELECT nullif(count(*), 0) FROM stores), 0) AS revenue_per_store,
       coalesce(lines, 0) AS total_line_items,
       coalesce(sold, 0) AS line_items_revenue,
       coalesce(net, 0) AS net_line_revenue,
       coalesce(bonus, 0) AS bonus_eligible_revenue,
       mean_line AS avg_line_item_value,
       coalesce(units_sold, 0)::BIGINT AS total_units_sold,
       coalesce(units_moved, 0)::BIGINT AS total_units_moved,
       coalesce(skus, 0) AS unique_skus_sold,
       (SELECT count(*) FROM sku_reference) AS unique_products_in_catalog,
       (SELECT sum(unit_price::DECIMAL(18, 2))::DOUBLE / count(unit_price) FROM sku_reference)
           AS avg_product_price,
       (SELECT count(*) FROM sku_reference WHERE is_bonus_eligible) AS bonus_eligible_products,
       coalesce(issued, 0) AS coupons_issued,
       coalesce(by_status['redeemed'], 0)::BIGINT AS coupons_redeemed,
       coalesce(by_status['expired'], 0)::BIGINT AS coupons_expired,
       coalesce(by_status['voided'], 0)::BIGINT AS coupons_voided,
       coalesce(by_status['issued'], 0)::BIGINT AS outstanding_coupons,
       coalesce(coupons_redeemed / issued, 0) AS coupon_redemption_rate,
       (SELECT avg(discount_value) FROM coupon_rules) AS avg_discount_value,
       coalesce(held, 0)::BIGINT AS total_current_points_balance,
       mean_peak AS avg_points_balance,
       mean_latest AS avg_latest_points_balance,
       coalesce(held, 0) * 0.01::DOUBLE AS points_liability,
       coalesce(earned, 0)::BIGINT AS points_earned,
       coalesce(redeemed, 0)::BIGINT AS points_redeemed,
       coalesce(served, 0) AS total_csr_interactions,
       (SELECT count(*) FROM csr WHERE is_active) AS active_csr_agents,
       coalesce(served / (SELECT nullif(count(*), 0) FROM csr WHERE is_active), 0)
           AS avg_activities_per_csr,
       coalesce(served_lately, 0) AS csr_activities_this_month
FROM together
