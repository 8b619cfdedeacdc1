WITH sold AS (
    SELECT sku, member_id, quantity, line_total::DECIMAL(18, 2) AS amount
    FROM transaction_items JOIN member_transactions USING (transaction_id) WHERE NOT is_return
)
SELECT if(grouping(category) = 1, 'all', 'category') AS level, category,
       coalesce(100 * count(DISTINCT sku) FILTER (is_bonus_eligible)
           / nullif(count(DISTINCT sku), 0), 0) AS bonus_sku_pct,
       coalesce(sum(amount) FILTER (is_bonus_eligible), 0)::DOUBLE AS bonus_revenue,
       coalesce(sum(amount) FILTER (is_bonus_eligible IS NOT TRUE), 0)::DOUBLE AS standard_revenue,
       coalesce(100 * bonus_revenue / nullif(sum(amount), 0), 0) AS bonus_share_pct,
       coalesce(sum(quantity), 0)::BIGINT AS units_sold, count(DISTINCT member_id) AS buyers,
       coalesce(units_sold / nullif(buyers, 0), 0) AS units_per_buyer
FROM sku_reference LEFT JOIN sold USING (sku)
GROUP BY ROLLUP (category)
