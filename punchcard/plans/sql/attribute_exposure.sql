WITH sizes AS (
    SELECT 63 - grouping(enrollment_date, enrollment_source, member_status, tier, opt_in_email,
                         opt_in_sms) AS mask,
           count(*) AS size
    FROM loyalty_members
    GROUP BY CUBE (enrollment_date, enrollment_source, member_status, tier, opt_in_email, opt_in_sms)
), combinations AS (
    SELECT mask, count(*) AS value_groups, min(size) AS smallest_group,
           count(*) FILTER (size = 1) AS singled_out, sum(if(size < 10, size, 0))::BIGINT AS exposed
    FROM sizes WHERE mask > 0 GROUP BY mask
)
SELECT concat_ws(',', if(mask & 32 > 0, 'enrollment_date', NULL),
                 if(mask & 16 > 0, 'enrollment_source', NULL),
                 if(mask & 8 > 0, 'member_status', NULL), if(mask & 4 > 0, 'tier', NULL),
                 if(mask & 2 > 0, 'opt_in_email', NULL), if(mask & 1 > 0, 'opt_in_sms', NULL))
           AS known_attributes,
       bit_count(mask)::INTEGER AS attribute_count, value_groups, smallest_group, singled_out, exposed,
       exposed > 0 AND NOT EXISTS (
           FROM combinations part
           WHERE part.exposed > 0 AND part.mask <> whole.mask AND part.mask & whole.mask = part.mask
       ) AS is_minimal
FROM combinations whole
