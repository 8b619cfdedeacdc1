SELECT if(grouping(region) = 1, 'all', 'region') AS level, region,
       count(DISTINCT store_id) AS store_count,
       coalesce(count(transaction_id) / nullif(store_count, 0), 0) AS transactions_per_store,
       coalesce(count(DISTINCT member_id) / nullif(store_count, 0), 0) AS members_per_store,
       coalesce((sum(total::DECIMAL(18, 2)) FILTER (transaction_type = 'purchase'))::DOUBLE
           / count(transaction_id), 0) AS revenue_per_transaction,
       coalesce(transactions_per_store
           / nullif(max(transactions_per_store * grouping(region)) OVER (), 0), 0) AS activity_index
FROM stores LEFT JOIN member_transactions USING (store_id)
GROUP BY ROLLUP (region)
