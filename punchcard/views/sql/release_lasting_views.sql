WITH winners AS (
    SELECT *, try_cast(payload AS JSON) AS body,
           CASE table_name WHEN 'loyalty_members' THEN member_id
                           WHEN 'member_transactions' THEN transaction_id END AS row_id
    FROM mirror_changes
    WHERE row_id IS NOT NULL
      AND (op = 'delete' OR op IN ('insert', 'update') AND json_type(body) = 'OBJECT')
    QUALIFY row_number() OVER (PARTITION BY table_name, row_id ORDER BY change_seq DESC) = 1
), stages (stage) AS (
    VALUES ('deployed'), ('switched'), ('rolled_back')
), members AS (
    SELECT stage, m.member_id FROM loyalty_members m CROSS JOIN stages
    ANTI JOIN winners ON stage = 'switched' AND table_name = 'loyalty_members' AND row_id = m.member_id
    UNION ALL
    SELECT 'switched', row_id FROM winners WHERE table_name = 'loyalty_members' AND op <> 'delete'
), transactions AS (
    SELECT stage, t.member_id, t.store_id FROM member_transactions t CROSS JOIN stages
    ANTI JOIN winners
        ON stage = 'switched' AND table_name = 'member_transactions' AND row_id = t.transaction_id
    UNION ALL
    SELECT 'switched', member_id, store_id FROM winners
    WHERE table_name = 'member_transactions' AND op <> 'delete'
), counts AS (
    SELECT stage,
           (SELECT count(*) FROM members WHERE stage = s.stage) AS v_member_summary,
           (SELECT count(*) FROM members WHERE stage = s.stage) AS v_member_engagement,
           (SELECT count(*) FROM stores) AS v_store_performance,
           (SELECT count(*) FROM sku_reference) AS v_product_popularity,
           (SELECT count(*) FROM coupon_rules) AS v_campaign_effectiveness,
           (SELECT count(*) FROM transactions JOIN members USING (stage, member_id)
            JOIN stores USING (store_id) WHERE stage = s.stage) AS v_transaction_history,
           (SELECT count(*) FROM member_points JOIN members USING (member_id)
            WHERE stage = s.stage) AS v_points_activity,
           (SELECT count(*) FROM coupons JOIN coupon_rules ON rule_id = coupon_rule_id)
               AS v_coupon_activity,
           (SELECT count(*) FROM csr_activities JOIN csr USING (csr_id) JOIN members USING (member_id)
            WHERE stage = s.stage) AS v_audit_trail
    FROM stages s
)
UNPIVOT counts ON COLUMNS('^v_') INTO NAME view_name VALUE row_count
