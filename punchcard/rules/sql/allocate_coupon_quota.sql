WITH weights AS (
    SELECT store_id, count(DISTINCT member_id) FILTER (transaction_type = 'purchase') AS weight
    FROM stores LEFT JOIN member_transactions USING (store_id) GROUP BY store_id
), bases AS (
    SELECT *,
           greatest(round_even(1000000 * weight / nullif(sum(weight) OVER (), 0), 0), 2)::BIGINT
               AS base_quota
    FROM weights
)
SELECT *,
       (base_quota
        + if(store_id = min(store_id) OVER (), 1000000 - sum(base_quota) OVER (), 0))::BIGINT
           AS quota
FROM bases
