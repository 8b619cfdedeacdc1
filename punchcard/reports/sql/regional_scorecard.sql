WITH sales AS (
    SELECT region, store_id, transaction_id, member_id, item_count, year(transaction_date) AS year,
           if(transaction_type = 'purchase', round(total * 100)::BIGINT, NULL) AS cents
    FROM stores LEFT JOIN member_transactions USING (store_id)
), by_store AS (
    SELECT region, count(DISTINCT member_id) AS members, sum(cents) / 100 / count(cents) AS ticket,
           avg(item_count) AS basket, avg(basket) OVER (PARTITION BY region) AS regional_basket
    FROM sales GROUP BY region, store_id
), of_stores AS (
    SELECT region AS store_region,
           sum(members)::BIGINT AS store_members,
           avg(ticket) AS avg_store_ticket,
           avg(basket) AS avg_basket_size,
           count(*) FILTER (basket - regional_basket > 1e-9) AS stores_above_basket
    FROM by_store GROUP BY region
), of_sales AS (
    SELECT region,
           count(DISTINCT store_id) AS store_count,
           count(transaction_id) AS transaction_count,
           coalesce(sum(cents), 0) / 100 AS revenue,
           coalesce((coalesce(sum(cents) FILTER (year = 2026), 0) - sum(cents) FILTER (year = 2025))
                    / nullif(sum(cents) FILTER (year = 2025), 0), 0) AS revenue_growth,
           count(DISTINCT member_id) AS unique_members
    FROM sales GROUP BY region
)
SELECT * EXCLUDE (store_region)
FROM of_sales JOIN of_stores ON region IS NOT DISTINCT FROM store_region
