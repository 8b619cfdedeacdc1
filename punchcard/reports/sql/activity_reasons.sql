WITH parsed AS (
    SELECT activity_type, try_cast(details AS JSON) AS body FROM csr_activities
), fields AS (
    SELECT activity_type,
           coalesce(json_type(body) = 'OBJECT', false) AS readable,
           [if(readable AND json_type(body, '$.' || name) = 'VARCHAR', body ->> name, NULL)
            FOR name IN ['action', 'reason', 'from_status', 'from_tier', 'to_status', 'to_tier']]
               AS texts
    FROM parsed
)
SELECT activity_type, readable, texts[1] AS action, texts[2] AS reason,
       coalesce(texts[3], texts[4]) AS from_value,
       coalesce(texts[5], texts[6]) AS to_value,
       count(*) AS activity_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY activity_type) AS share_pct
FROM fields GROUP BY 1, 2, 3, 4, 5, 6
