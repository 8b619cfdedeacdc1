WITH lines AS (
    SELECT sku, quantity, is_return, round(line_total * 100)::BIGINT AS amount, member_id,
           member_status
    FROM transaction_items
    JOIN member_transactions USING (transaction_id)
    LEFT JOIN loyalty_members USING (member_id)
), nodes AS (
    SELECT CASE grouping(category, brand) WHEN 0 THEN 'category_brand' WHEN 1 THEN 'category'
                ELSE 'brand' END AS level,
           category, brand,
           count(DISTINCT sku) AS sku_count,
           coalesce(sum(quantity) FILTER (NOT is_return), 0)::BIGINT AS units_sold,
           coalesce(sum(quantity) FILTER (is_return), 0) AS returned,
           coalesce(sum(amount) FILTER (NOT is_return), 0) AS cents,
           count(DISTINCT member_id) FILTER (NOT is_return) AS buyers,
           count(DISTINCT member_id) FILTER (NOT is_return AND member_status = 'active') AS reached
    FROM sku_reference LEFT JOIN lines USING (sku)
    GROUP BY GROUPING SETS ((category), (brand), (category, brand))
)
SELECT level, category, brand, sku_count, units_sold, cents / 100 AS revenue, buyers,
       coalesce(100 * returned / nullif(units_sold, 0), 0) AS return_rate_pct,
       100 * reached / (SELECT greatest(count(*), 1) FROM loyalty_members
                        WHERE member_status = 'active') AS penetration_pct,
       coalesce(cents / 100 / nullif(buyers, 0), 0) AS revenue_per_buyer,
       coalesce(100 * cents / nullif(if(level = 'category_brand',
                                        sum(cents) OVER (PARTITION BY level, category),
                                        sum(cents) OVER (PARTITION BY level)), 0), 0)
           AS revenue_share_pct
FROM nodes
