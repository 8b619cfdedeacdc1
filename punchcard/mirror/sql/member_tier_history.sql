WITH events AS (
    SELECT member_id, NULL::BIGINT AS change_seq, NULL::TIMESTAMPTZ AS moment, true AS present, tier
    FROM loyalty_members
    UNION
    SELECT member_id, change_seq, committed_at, op <> 'delete',
           if(op = 'delete', NULL, try_cast(payload AS JSON) ->> 'tier')
    FROM mirror_changes
    WHERE table_name = 'loyalty_members' AND member_id IS NOT NULL
      AND (op = 'delete'
           OR op IN ('insert', 'update') AND json_type(try_cast(payload AS JSON)) = 'OBJECT')
), turns AS (
    FROM events
    WINDOW history AS (PARTITION BY member_id ORDER BY change_seq NULLS FIRST)
    QUALIFY present <> lag(present, 1, false) OVER history
         OR tier IS DISTINCT FROM lag(tier) OVER history
)
SELECT member_id, (count(*) FILTER (present) OVER periods)::INT AS period_no, tier,
       moment AS valid_from, lead(moment) OVER periods AS valid_to
FROM turns
WINDOW periods AS (PARTITION BY member_id ORDER BY change_seq NULLS FIRST)
QUALIFY present
