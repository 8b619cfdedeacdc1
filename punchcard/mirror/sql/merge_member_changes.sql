WITH winners AS (
    SELECT member_id, op, change_seq, try_cast(payload AS JSON) AS body FROM mirror_changes
    WHERE table_name = 'loyalty_members' AND member_id IS NOT NULL
      AND (op = 'delete' OR op IN ('insert', 'update') AND json_type(body) = 'OBJECT')
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY change_seq DESC) = 1
)
SELECT *, NULL::BIGINT AS last_change_seq FROM loyalty_members ANTI JOIN winners USING (member_id)
UNION ALL
SELECT member_id,
       unnest(json_transform(body, '{
           "first_name": "VARCHAR", "last_name": "VARCHAR", "email": "VARCHAR", "phone": "VARCHAR",
           "enrollment_date": "DATE", "enrollment_source": "VARCHAR", "member_status": "VARCHAR",
           "tier": "VARCHAR", "opt_in_email": "BOOLEAN", "opt_in_sms": "BOOLEAN",
           "diy_account_id": "VARCHAR", "created_at": "TIMESTAMPTZ",
           "updated_at": "TIMESTAMPTZ"}')),
       change_seq
FROM winners WHERE op <> 'delete'
