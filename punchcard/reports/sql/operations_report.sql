WITH sales AS (
    SELECT count(*) AS transaction_count,
           coalesce(sum(total::DECIMAL(18, 2)), 0)::DOUBLE AS transaction_value,
           transaction_value / greatest(count(*), 1) AS avg_value,
           count(*) FILTER (total > 100) AS high_value_count
    FROM member_transactions JOIN loyalty_members USING (member_id) JOIN stores USING (store_id)
), ledger AS (
    FROM member_points SEMI JOIN loyalty_members USING (member_id)
), flow AS (
    SELECT coalesce(sum(points_amount) FILTER (activity_type = 'earn'), 0)::BIGINT AS points_issued,
           abs(coalesce(sum(points_amount) FILTER (activity_type = 'redeem'), 0))::BIGINT
               AS points_redeemed
    FROM ledger
), service AS (
    SELECT count(*) AS service_events,
           count(*) FILTER (activity_type IN ('tier_override', 'coupon_adjust')) AS exception_events
    FROM csr_activities JOIN loyalty_members USING (member_id) JOIN csr USING (csr_id)
), balances AS (
    SELECT coalesce(sum(balance), 0)::BIGINT AS points_float,
           count(*) FILTER (balance <= 100) AS balance_to_100,
           count(*) FILTER (balance BETWEEN 101 AND 500) AS balance_to_500,
           count(*) FILTER (balance BETWEEN 501 AND 1000) AS balance_to_1000,
           count(*) FILTER (balance > 1000) AS balance_over_1000
    FROM (SELECT first(balance_after ORDER BY point_id DESC) AS balance
          FROM ledger GROUP BY member_id)
)
SELECT sales.*, flow.*,
       if(transaction_count = 0, 0, points_issued / transaction_count) AS points_per_transaction,
       service.*, balances.*
FROM sales POSITIONAL JOIN flow POSITIONAL JOIN service POSITIONAL JOIN balances
