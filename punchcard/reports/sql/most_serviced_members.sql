SELECT activity_type, member_id, first_name || ' ' || last_name AS member_name,
       count(*) AS activity_count,
       (row_number() OVER busiest)::INT AS place
FROM csr_activities JOIN loyalty_members USING (member_id) SEMI JOIN csr USING (csr_id)
GROUP BY activity_type, member_id, member_name
WINDOW busiest AS (PARTITION BY activity_type ORDER BY count(*) DESC, member_id)
QUALIFY place <= 10
