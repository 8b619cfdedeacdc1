SELECT c_custkey AS member_id, c_name AS full_name, NULL::VARCHAR AS email,
       NULL::DATE AS enrollment_date,
       coalesce(c_mktsegment, 'Bronze') AS tier,
       coalesce(try_cast(trunc(c_acctbal) AS BIGINT), 0) AS current_points_balance,
       count(o_custkey) AS total_transactions,
       sum(o_totalprice::DECIMAL(18, 2))::DOUBLE AS total_spend,
       min(o_orderdate)::DATE AS first_purchase_date,
       max(o_orderdate)::DATE AS last_purchase_date
FROM customer LEFT JOIN orders ON o_custkey = c_custkey
GROUP BY c_custkey, c_name, c_mktsegment, c_acctbal
