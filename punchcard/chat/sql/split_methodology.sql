WITH replies AS (
    SELECT DISTINCT message_id, message_text,
           regexp_extract(
               message_text,
               '(?is)^(.*?)(\*\*how i got these numbers\*\*'
                   || '|#{2,3}[\s\v\x85\pZ]*how i got these numbers)(.*)$',
               ['before', 'heading', 'after']) AS parts
    FROM agent_messages WHERE speaker = 'assistant'
)
SELECT message_id,
       if(parts.heading <> '', regexp_replace(parts.before, '[\s\v\x85\pZ]+$', ''), message_text)
           AS body,
       nullif(regexp_replace(parts.after, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')
           AS methodology
FROM replies
