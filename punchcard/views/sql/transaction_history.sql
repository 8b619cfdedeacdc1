SELECT transaction_id,
       member_id, first_name || ' ' || last_name AS member_name, tier AS member_tier,
       store_id, store_name, city AS store_city, state AS store_state, region AS store_region,
       member_transactions.* EXCLUDE (transaction_id, member_id, store_id)
FROM member_transactions JOIN loyalty_members USING (member_id) JOIN stores USING (store_id)
