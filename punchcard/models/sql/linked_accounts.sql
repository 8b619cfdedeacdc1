WITH RECURSIVE contacts AS (
    SELECT member_id, lower(trim(email, ' ')) AS contact FROM loyalty_members WHERE email LIKE '%@%'
    UNION ALL
    SELECT member_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM loyalty_members
    WHERE length(digits) >= 7
), stars AS (
    SELECT member_id AS a, min(member_id) OVER (PARTITION BY contact) AS b FROM contacts
), links AS (
    SELECT a, b FROM stars UNION SELECT b, a FROM stars
), reached (member_id, origin) AS (
    SELECT member_id, member_id FROM loyalty_members
    UNION
    SELECT b, origin FROM reached JOIN links ON a = member_id WHERE origin < b
)
SELECT member_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY member_id
