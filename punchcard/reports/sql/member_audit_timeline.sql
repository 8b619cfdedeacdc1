SELECT activity_id, member_id, row_number() OVER history AS step_no, activity_date, activity_type,
       csr_name, details,
       (activity_date - lag(activity_date) OVER history)::INT AS days_since_previous
FROM csr_activities JOIN csr USING (csr_id) SEMI JOIN loyalty_members USING (member_id)
WINDOW history AS (PARTITION BY member_id ORDER BY activity_date NULLS LAST, activity_id)
