-- Percentages are in tenths, rounded half up.
WITH sold AS (
    SELECT coalesce(sum(round(line_total * 100)::BIGINT), 0) AS cents, sum(cents) OVER () AS whole,
           if(whole = 0, 0,
              sign(cents * whole) * ((2000 * abs(cents) + abs(whole)) // abs(2 * whole)))
               AS share
    FROM transaction_items WHERE NOT is_return GROUP BY category
), category_returns AS (
    SELECT (2000 * count(*) FILTER (is_return) + count(*)) // (2 * count(*)) AS share
    FROM transaction_items GROUP BY category
), regions AS (
    SELECT coalesce(sum(round(total * 100)::BIGINT), 0) AS cents
    FROM member_transactions JOIN stores USING (store_id) GROUP BY region
), busy_stores AS (
    SELECT count(*) AS visits, count(*) FILTER (transaction_type = 'return') AS returned,
           (2000 * returned + visits) // (2 * visits) AS share
    FROM member_transactions JOIN stores USING (store_id) GROUP BY store_id HAVING visits >= 50
), results (check_name, metric, holds) AS (
    SELECT 'category_concentration', if(count(*) < 3, 0, list_sum(max(share, 3)) / 10) AS figure,
           figure BETWEEN 30 AND 85 AND max(share) - min(share) > 30
    FROM sold
    UNION ALL
    SELECT 'category_return_variance', coalesce(max(share) - min(share), 0) / 10 AS figure,
           figure > 1
    FROM category_returns
    UNION ALL
    SELECT 'regional_variance',
           coalesce(100 * (max(cents) - min(cents)) / nullif(avg(cents), 0), 0) AS figure,
           figure > 5
    FROM regions
    UNION ALL
    SELECT 'store_return_outliers',
           coalesce(max(share) * sum(visits) / nullif(1000 * sum(returned), 0), 0) AS figure,
           figure > 1.3
    FROM busy_stores
)
SELECT check_name, metric, if(holds, 'PASS', 'WARN') AS status FROM results
