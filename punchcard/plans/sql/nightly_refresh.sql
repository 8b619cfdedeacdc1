WITH winners AS (
    SELECT *, try_cast(payload AS JSON) AS body,
           CASE table_name WHEN 'loyalty_members' THEN member_id
                           WHEN 'member_transactions' THEN transaction_id END AS id
    FROM mirror_changes
    WHERE id IS NOT NULL
      AND (op = 'delete' OR op IN ('insert', 'update') AND json_type(body) = 'OBJECT')
    QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY change_seq DESC) = 1
), accounts AS (
    SELECT member_id, tier, member_status FROM loyalty_members
    ANTI JOIN winners ON table_name = 'loyalty_members' AND id = loyalty_members.member_id
    UNION ALL
    SELECT id, body ->> 'tier', body ->> 'member_status' FROM winners
    WHERE table_name = 'loyalty_members' AND op <> 'delete'
), visits AS (
    SELECT member_id, transaction_type, total FROM member_transactions
    ANTI JOIN winners
        ON table_name = 'member_transactions' AND id = member_transactions.transaction_id
    UNION ALL
    SELECT member_id, body ->> 'transaction_type', try_cast(body ->> 'total' AS DOUBLE) FROM winners
    WHERE table_name = 'member_transactions' AND op <> 'delete'
), sales AS (
    SELECT member_id, count(*) AS made,
           sum(total::DECIMAL(18, 2)) FILTER (transaction_type = 'purchase') AS spend
    FROM visits GROUP BY member_id
), ledger AS (
    SELECT member_id, sum(points_amount) AS balance FROM member_points GROUP BY member_id
)
SELECT tier,
       count(*) AS members,
       count(*) FILTER (member_status = 'active') AS active_members,
       coalesce(sum(made), 0)::BIGINT AS transaction_count,
       coalesce(sum(spend), 0)::DOUBLE AS revenue,
       coalesce(sum(balance), 0)::BIGINT AS points_balance
FROM accounts LEFT JOIN sales USING (member_id) LEFT JOIN ledger USING (member_id)
GROUP BY tier
