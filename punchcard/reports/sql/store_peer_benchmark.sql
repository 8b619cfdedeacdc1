WITH busy AS (
    SELECT store_id, store_type,
           coalesce(sum(total::DECIMAL(18, 2)) FILTER (transaction_type = 'purchase'), 0) AS paid,
           coalesce(sum(abs(total)::DECIMAL(18, 2)) FILTER (transaction_type = 'return'), 0)
               AS repaid,
           count(*) FILTER (transaction_type = 'purchase') AS bought,
           count(*) FILTER (transaction_type = 'return') AS returned
    FROM stores JOIN member_transactions USING (store_id) GROUP BY ALL HAVING count(*) >= 20
)
SELECT store_id, store_type, paid::DOUBLE AS revenue, repaid::DOUBLE AS refunds,
       coalesce(100 * returned / nullif(bought, 0), 0) AS return_rate_pct,
       coalesce(100 * sum(returned) OVER peers / nullif(sum(bought) OVER peers, 0), 0)
           AS peer_return_rate_pct,
       coalesce(100 * sum(returned) OVER () / nullif(sum(bought) OVER (), 0), 0)
           AS network_return_rate_pct,
       (sum(paid) OVER peers)::DOUBLE / count(*) OVER peers AS peer_avg_revenue,
       (sum(paid) OVER ())::DOUBLE / count(*) OVER () AS network_avg_revenue,
       (row_number() OVER (ORDER BY return_rate_pct DESC, store_id))::INT AS return_rank
FROM busy WINDOW peers AS (PARTITION BY store_type)
