SELECT point_id, member_id, first_name || ' ' || last_name AS member_name, tier AS member_tier,
       member_points.* EXCLUDE (point_id, member_id)
FROM member_points JOIN loyalty_members USING (member_id)
