WITH sales AS (
    SELECT store_id, store_name, region,
           count(*) FILTER (transaction_type = 'purchase') AS purchase_count,
           coalesce(sum(round(total * 100)::BIGINT) FILTER (transaction_type = 'purchase'), 0)
               AS cents,
           count(DISTINCT member_id) AS unique_members,
           avg(item_count) AS avg_basket_size
    FROM stores LEFT JOIN member_transactions USING (store_id) GROUP BY ALL
)
SELECT store_id, store_name, region, purchase_count, cents / 100 AS revenue, unique_members,
       avg_basket_size,
       (row_number() OVER ranked)::INT AS revenue_rank,
       coalesce(100 * sum(cents) OVER ranked / nullif(sum(cents) OVER (), 0), 0)
           AS cumulative_share_pct
FROM sales WINDOW ranked AS (ORDER BY cents DESC, store_id)
