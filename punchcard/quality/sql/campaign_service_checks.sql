WITH ruled AS (
    SELECT campaign_name, coupon_rules.discount_type, status
    FROM coupons JOIN coupon_rules ON rule_id = coupon_rule_id
), campaigns AS (
    SELECT (2000 * count(*) FILTER (status = 'redeemed') + count(*)) // (2 * count(*)) AS tenths
    FROM ruled GROUP BY campaign_name
), departments AS (
    SELECT count(*) AS activities FROM csr_activities JOIN csr USING (csr_id) GROUP BY department
), results (check_name, metric, holds) AS (
    SELECT 'campaign_variance', coalesce(max(tenths) - min(tenths), 0) / 10 AS figure, figure > 5
    FROM campaigns
    UNION ALL
    SELECT 'discount_types', count(*), count(*) >= 2 FROM (SELECT DISTINCT discount_type FROM ruled)
    UNION ALL
    SELECT 'csr_departments', count(*), count(*) >= 3 AND count(DISTINCT activities) > 1
    FROM departments
)
SELECT check_name, metric, if(holds, 'PASS', 'WARN') AS status FROM results
