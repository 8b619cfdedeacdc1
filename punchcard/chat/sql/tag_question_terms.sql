WITH listed (kind, target, texts) AS (
    VALUES ('table', 'loyalty_members', ['members', 'customers', 'enrollees']),
           ('table', 'member_transactions', ['sales', 'purchases']),
           ('table', 'stores', ['locations', 'shops', 'branches']),
           ('table', 'sku_reference', ['items', 'skus', 'parts', 'catalog']),
           ('table', 'coupons', ['vouchers', 'promo codes', 'offers']),
           ('table', 'member_points', ['points', 'points ledger']),
           ('table', 'csr', ['agents', 'support agents']),
           ('table', 'csr_activities', ['service calls']),
           ('table', 'transaction_items', ['line items']),
           ('column', 'tier', ['loyalty tier']),
           ('column', 'member_status', ['status', 'account status']),
           ('column', 'is_active', ['status']),
           ('column', 'total', ['revenue']),
           ('column', 'transaction_type', ['type']),
           ('column', 'store_type', ['type', 'format']),
           ('column', 'region', ['territory', 'district'])
), vocabulary (kind, target, text) AS (
    SELECT kind, target, unnest(texts) FROM listed
    UNION ALL SELECT 'value', 'region', region FROM stores
    UNION ALL SELECT 'value', 'category', category FROM sku_reference
    UNION ALL SELECT 'value', 'brand', brand FROM sku_reference
    UNION ALL SELECT 'value', 'campaign_name', campaign_name FROM coupon_rules
    UNION ALL SELECT 'value', 'department', department FROM csr
), terms AS (
    SELECT DISTINCT kind, target,
           [lower(word) FOR word IN regexp_extract_all(text, '[\pL\pN]+')] AS wanted
    FROM vocabulary
), asked AS (
    SELECT DISTINCT message_id,
           [lower(word) FOR word IN regexp_extract_all(message_text, '[\pL\pN]+')] AS said
    FROM agent_messages WHERE speaker = 'user'
), matches AS (
    SELECT message_id, kind, target, array_to_string(wanted, ' ') AS term,
           len([n FOR n IN range(len(said)) IF said[n + 1 : n + len(wanted)] = wanted])::INT
               AS mentions
    FROM asked JOIN terms ON list_contains(said, wanted[1])
)
FROM matches WHERE mentions > 0
