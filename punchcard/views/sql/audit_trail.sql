SELECT activity_id, csr_id, csr_name, department AS csr_department, member_id,
       first_name || ' ' || last_name AS member_name, tier AS member_tier,
       csr_activities.* EXCLUDE (activity_id, csr_id, member_id)
FROM csr_activities JOIN csr USING (csr_id) JOIN loyalty_members USING (member_id)
