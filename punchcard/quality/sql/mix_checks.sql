-- Shares are in tenths of a percent, rounded half up.
WITH codes (subject, code) AS (
    SELECT 'tier', tier FROM loyalty_members
    UNION ALL SELECT 'channel', channel FROM member_transactions
    UNION ALL SELECT 'type', transaction_type FROM member_transactions
    UNION ALL SELECT 'status', status FROM coupons
), tenths AS (
    SELECT subject || ' ' || code AS name,
           sum(count(*)) OVER (PARTITION BY subject) AS whole,
           (2000 * count(*) + whole) // (2 * whole) AS share
    FROM codes GROUP BY subject, code
), shares AS (
    SELECT coalesce(max(share) FILTER (name = 'tier Bronze'), 0) AS bronze,
           coalesce(max(share) FILTER (name = 'tier Silver'), 0) AS silver,
           coalesce(max(share) FILTER (name = 'tier Gold'), 0) AS gold,
           coalesce(max(share) FILTER (name = 'tier Platinum'), 0) AS platinum,
           coalesce(max(share) FILTER (name = 'channel in-store'), 0) AS in_store,
           coalesce(max(share) FILTER (name = 'channel online'), 0) AS online,
           coalesce(max(share) FILTER (name = 'type return'), 0) AS returned,
           coalesce(max(share) FILTER (name IN ('status redeemed', 'status expired')), 0) AS ended
    FROM tenths
)
SELECT 'tier_split' AS check_name, bronze / 10 AS metric,
       CASE WHEN least(bronze, silver, gold, platinum) <= 20 THEN 'FAIL'
            WHEN greatest(bronze, silver, gold, platinum) >= 750 THEN 'FAIL'
            WHEN bronze > silver AND silver > gold AND gold > platinum THEN 'PASS'
            ELSE 'WARN' END AS status
FROM shares
UNION ALL SELECT 'channel_mix', (in_store - online) / 10, if(in_store > online, 'PASS', 'FAIL')
FROM shares
UNION ALL SELECT 'return_rate', returned / 10, if(returned BETWEEN 10 AND 200, 'PASS', 'FAIL')
FROM shares
UNION ALL SELECT 'coupon_status', ended / 10, if(ended < 800, 'PASS', 'FAIL') FROM shares
