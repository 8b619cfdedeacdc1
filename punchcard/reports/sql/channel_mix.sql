WITH mix AS (
    SELECT CASE grouping(region, store_id)
               WHEN 0 THEN 'store' WHEN 1 THEN 'region' ELSE 'network'
           END AS level,
           region, store_id, channel,
           count(*) AS transaction_count,
           count(*) FILTER (transaction_type = 'purchase') AS purchase_count,
           count(total) FILTER (transaction_type = 'purchase') AS priced,
           count(*) FILTER (transaction_type = 'return') AS returned,
           coalesce(sum(round(total * 100)::BIGINT) FILTER (transaction_type = 'purchase'), 0)
               AS cents
    FROM member_transactions JOIN loyalty_members USING (member_id) JOIN stores USING (store_id)
    GROUP BY channel, ROLLUP (region, store_id)
)
SELECT level, region, store_id, channel, transaction_count, purchase_count,
       cents / 100 AS revenue,
       cents / 100 / nullif(priced, 0) AS avg_order_value,
       coalesce(100 * returned / nullif(purchase_count, 0), 0) AS return_rate_pct,
       coalesce(100 * cents / nullif(sum(cents) OVER scoped, 0), 0) AS revenue_share_pct,
       100 * transaction_count / sum(transaction_count) OVER scoped AS transaction_share_pct
FROM mix WINDOW scoped AS (PARTITION BY level, region, store_id)
