WITH held AS (
    SELECT transaction_id, sku, count(*) OVER (PARTITION BY sku) AS baskets
    FROM transaction_items
    JOIN member_transactions USING (transaction_id) SEMI JOIN sku_reference USING (sku)
    WHERE NOT is_return AND transaction_type = 'purchase'
    GROUP BY transaction_id, sku
)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS baskets_together,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) / a.baskets AS confidence_a,
       count(*) / b.baskets AS confidence_b,
       count(*) * (SELECT count(DISTINCT transaction_id) FROM held) / (a.baskets * b.baskets)
           AS lift
FROM held a JOIN held b ON a.transaction_id = b.transaction_id AND a.sku < b.sku
GROUP BY a.sku, b.sku, a.baskets, b.baskets
HAVING count(*) >= 3
