WITH sales AS (
    SELECT store_id, transaction_id, member_id, item_count, year(transaction_date) AS year,
           if(transaction_type = 'purchase', round(total * 100)::BIGINT, NULL) AS cents
    FROM stores LEFT JOIN member_transactions USING (store_id)
), by_store AS (
    SELECT count(transaction_id) AS visits,
           coalesce(sum(cents), 0) AS paid,
           coalesce(sum(cents) FILTER (year = 2026), 0) AS latest,
           coalesce(sum(cents) FILTER (year = 2025), 0) AS earlier,
           count(DISTINCT member_id) AS members,
           sum(cents) / 100 / count(cents) AS ticket,
           avg(item_count) AS basket,
           avg(basket) OVER () AS network_basket
    FROM sales GROUP BY store_id
)
SELECT count(*) AS store_count,
       sum(visits)::BIGINT AS transaction_count,
       sum(paid) / 100 AS revenue,
       coalesce(sum(latest - earlier) / nullif(sum(earlier), 0), 0) AS revenue_growth,
       (SELECT count(DISTINCT member_id) FROM sales) AS unique_members,
       sum(members)::BIGINT AS store_members,
       avg(ticket) AS avg_store_ticket,
       avg(basket) AS avg_basket_size,
       count(*) FILTER (basket - network_basket > 1e-9) AS stores_above_basket
FROM by_store HAVING count(*) > 0
