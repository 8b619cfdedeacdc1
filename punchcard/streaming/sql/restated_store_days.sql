WITH arrivals AS (
    SELECT store_id, transaction_date,
           if(transaction_type = 'purchase', total::DECIMAL(18, 2), NULL) AS revenue,
           max(transaction_date) OVER (PARTITION BY store_id ORDER BY created_at, transaction_id)
               > transaction_date + 2 OR created_at::DATE > transaction_date + 7 AS is_late,
           max(transaction_date) OVER (PARTITION BY store_id) > transaction_date + 2
               OR max(created_at::DATE) OVER () > transaction_date + 7 AS is_final
    FROM member_transactions
    WHERE store_id IS NOT NULL AND transaction_date <= created_at::DATE + 1
)
SELECT store_id, transaction_date, is_final,
       count(*) FILTER (NOT is_late) AS booked_count,
       coalesce(sum(revenue) FILTER (NOT is_late), 0)::DOUBLE AS booked_revenue,
       count(*) FILTER (is_late) AS late_count,
       coalesce(sum(revenue) FILTER (is_late), 0)::DOUBLE AS late_revenue,
       coalesce(sum(revenue), 0)::DOUBLE AS restated_revenue
FROM arrivals GROUP BY 1, 2, 3
