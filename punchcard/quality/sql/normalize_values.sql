WITH codes (column_name, code, synonyms) AS (
    VALUES ('transaction_type', 'purchase', ['sale', 'buy', 'bought']),
           ('transaction_type', 'return', ['refund', 'returned']),
           ('channel', 'in-store', ['store', 'brick and mortar', 'in person', 'walk-in']),
           ('channel', 'online', ['web', 'website', 'ecommerce', 'digital']),
           ('channel', 'phone', ['call', 'telephone', 'phone order']),
           ('channel', 'mobile', []),
           ('tier', 'Bronze', ['basic', 'starter', 'entry level']),
           ('tier', 'Silver', ['second tier', 'mid-tier']),
           ('tier', 'Gold', ['third tier', 'premium']),
           ('tier', 'Platinum', ['top tier', 'highest tier', 'vip', 'elite']),
           ('member_status', 'active', ['current', 'enrolled', 'participating']),
           ('member_status', 'inactive', ['churned', 'lapsed', 'dormant', 'cancelled']),
           ('member_status', 'suspended', []),
           ('status', 'issued', []),
           ('status', 'redeemed', ['used', 'applied', 'claimed']),
           ('status', 'expired', ['lapsed', 'timed out']),
           ('status', 'voided', ['cancelled', 'removed', 'revoked']),
           ('activity_type', 'earn', ['earned', 'accrual', 'credit']),
           ('activity_type', 'redeem', ['redeemed', 'spent', 'burned', 'used']),
           ('activity_type', 'bonus', ['bonus points', 'bonus reward']),
           ('activity_type', 'expire', []),
           ('activity_type', 'adjust', []),
           ('store_type', 'hub', ['full-service store', 'main store']),
           ('store_type', 'satellite', ['small format', 'mini store']),
           ('store_type', 'retail', [])
), spellings AS (
    SELECT column_name, code, unnest(list_append(synonyms, lower(code))) AS spelling FROM codes
), stored (column_name, raw_value) AS (
    SELECT 'transaction_type', transaction_type FROM member_transactions
    UNION ALL SELECT 'channel', channel FROM member_transactions
    UNION ALL SELECT 'tier', tier FROM loyalty_members
    UNION ALL SELECT 'member_status', member_status FROM loyalty_members
    UNION ALL SELECT 'status', status FROM coupons
    UNION ALL SELECT 'activity_type', activity_type FROM member_points
    UNION ALL SELECT 'store_type', store_type FROM stores
)
SELECT column_name, raw_value, coalesce(code, raw_value) AS canonical_value, count(*) AS row_count
FROM (SELECT *, lower(trim(raw_value, ' ')) AS spelling FROM stored WHERE raw_value IS NOT NULL)
LEFT JOIN spellings USING (column_name, spelling)
GROUP BY ALL
