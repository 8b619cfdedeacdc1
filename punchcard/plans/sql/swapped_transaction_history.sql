SELECT o_orderkey AS transaction_id, o_custkey AS member_id, c_name AS member_name,
       coalesce(c_mktsegment, 'Bronze') AS member_tier, s_suppkey AS store_id, s_name AS store_name,
       NULL::VARCHAR AS store_city, n_name AS store_state, r_name AS store_region,
       o_orderdate::DATE AS transaction_date, 'purchase' AS transaction_type, subtotal, tax,
       o_totalprice AS total, item_count, NULL::VARCHAR AS channel, NULL::VARCHAR AS order_id,
       NULL::TIMESTAMPTZ AS created_at
FROM orders
JOIN (
    SELECT l_orderkey, min(l_suppkey) AS first_supplier, count(*)::INT AS item_count,
           sum(l_extendedprice) AS subtotal, sum(l_extendedprice * l_tax) AS tax
    FROM lineitem GROUP BY l_orderkey
) ON l_orderkey = o_orderkey
JOIN customer ON c_custkey = o_custkey
JOIN supplier ON s_suppkey = first_supplier
LEFT JOIN nation ON n_nationkey = s_nationkey
LEFT JOIN region ON r_regionkey = n_regionkey
