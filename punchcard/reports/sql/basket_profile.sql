WITH sold AS (
    SELECT transaction_id, sku_reference.category, brand
    FROM transaction_items JOIN sku_reference USING (sku) WHERE NOT is_return
), contained (transaction_id, dimension, label) AS (
    SELECT transaction_id, 'category', category FROM sold
    UNION SELECT transaction_id, 'brand', brand FROM sold
), redeemed AS (
    SELECT redeemed_transaction_id AS transaction_id, count(*) AS used
    FROM coupons WHERE status = 'redeemed' GROUP BY ALL
)
SELECT dimension, label,
       count(*) AS baskets,
       avg(item_count) AS avg_basket_size,
       sum(total::DECIMAL(18, 2))::DOUBLE / count(total) AS avg_basket_value,
       coalesce(sum(used), 0)::BIGINT AS redemptions
FROM contained
JOIN member_transactions USING (transaction_id) LEFT JOIN redeemed USING (transaction_id)
WHERE transaction_type = 'purchase'
GROUP BY dimension, label
