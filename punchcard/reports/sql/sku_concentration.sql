WITH sold AS (
    SELECT sku, quantity, round(line_total * 100)::BIGINT AS amount
    FROM transaction_items SEMI JOIN member_transactions USING (transaction_id) WHERE NOT is_return
), products AS (
    SELECT sku, category, coalesce(sum(amount), 0) AS cents, coalesce(sum(quantity), 0) AS units
    FROM sku_reference LEFT JOIN sold USING (sku) GROUP BY ALL
)
SELECT sku, category, cents / 100 AS revenue, units::BIGINT AS units_sold,
       (row_number() OVER (ORDER BY cents DESC, sku))::INT AS revenue_rank,
       (row_number() OVER (ORDER BY units DESC, sku))::INT AS units_rank,
       (row_number() OVER ranked)::INT AS category_rank,
       coalesce(100 * sum(cents) OVER ranked
                / nullif(sum(cents) OVER (PARTITION BY category), 0), 0) AS cumulative_share_pct,
       cents > (SELECT quantile_cont(cents::DOUBLE, 0.75) FROM products) AS top_quartile
FROM products WINDOW ranked AS (PARTITION BY category ORDER BY cents DESC, sku)
