WITH sold AS (
    SELECT sku, quantity, round(line_total * 100)::BIGINT AS amount
    FROM transaction_items SEMI JOIN member_transactions USING (transaction_id) WHERE NOT is_return
), by_sku AS (
    SELECT coalesce(sum(amount), 0) AS cents, coalesce(sum(quantity), 0) AS units,
           quantile_cont(cents::DOUBLE, 0.75) OVER () AS third_quartile
    FROM sku_reference LEFT JOIN sold USING (sku) GROUP BY sku
)
SELECT count(*) AS products,
       coalesce(sum(units), 0)::BIGINT AS units_sold,
       coalesce(sum(cents), 0) / 100 AS revenue,
       revenue / greatest(count(*), 1) AS revenue_per_product,
       count(*) FILTER (cents > third_quartile) AS top_quartile_products
FROM by_sku
