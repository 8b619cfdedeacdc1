SELECT 'v_member_summary' AS view_name, count(*) AS row_count FROM loyalty_members
UNION ALL SELECT 'v_member_engagement', count(*) FROM loyalty_members
UNION ALL SELECT 'v_store_performance', count(*) FROM stores
UNION ALL SELECT 'v_product_popularity', count(*) FROM sku_reference
UNION ALL SELECT 'v_campaign_effectiveness', count(*) FROM coupon_rules
UNION ALL SELECT 'v_transaction_history', count(*)
    FROM member_transactions SEMI JOIN loyalty_members USING (member_id)
    SEMI JOIN stores USING (store_id)
UNION ALL SELECT 'v_points_activity', count(*)
    FROM member_points SEMI JOIN loyalty_members USING (member_id)
UNION ALL SELECT 'v_coupon_activity', count(*)
    FROM coupons SEMI JOIN coupon_rules ON rule_id = coupon_rule_id
UNION ALL SELECT 'v_audit_trail', count(*)
    FROM csr_activities SEMI JOIN csr USING (csr_id) SEMI JOIN loyalty_members USING (member_id)
