SELECT date_trunc('day', created_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
       store_id, store_name, region,
       count(*) AS transaction_count,
       count(*) FILTER (transaction_date < (created_at AT TIME ZONE 'UTC')::DATE) AS posted_late,
       coalesce(sum(total::DECIMAL(18, 2)) FILTER (transaction_type = 'purchase'), 0)::DOUBLE
           AS revenue
FROM member_transactions JOIN stores USING (store_id)
WHERE created_at IS NOT NULL
GROUP BY ALL
