WITH placed AS (
    SELECT region, state, city, stores.store_id, transaction_id, member_id, transaction_type,
           item_count, total::DECIMAL(18, 2) AS amount
    FROM stores FULL JOIN member_transactions ON stores.store_id = member_transactions.store_id
)
SELECT CASE grouping(region, state, city, store_id)
           WHEN 0 THEN 'store' WHEN 1 THEN 'city' WHEN 3 THEN 'state' WHEN 7 THEN 'region'
           ELSE 'all'
       END AS level,
       region, state, city, store_id,
       count(DISTINCT store_id) AS total_stores,
       count(transaction_id) AS total_transactions,
       count(*) FILTER (transaction_type = 'purchase') AS purchase_count,
       count(*) FILTER (transaction_type = 'return') AS return_count,
       coalesce(sum(amount) FILTER (transaction_type = 'purchase'), 0)::DOUBLE AS total_revenue,
       sum(amount)::DOUBLE / count(amount) AS avg_transaction_value,
       avg(item_count) AS avg_items,
       count(DISTINCT member_id) AS unique_members,
       if(purchase_count = 0, 0, return_count / purchase_count) AS return_rate,
       if(total_stores = 0, 0, total_revenue / total_stores) AS revenue_per_store
FROM placed
GROUP BY ROLLUP (region, state, city, store_id)
