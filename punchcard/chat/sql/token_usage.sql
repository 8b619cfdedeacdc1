SELECT if(grouping(question_no) = 1, 'session', 'question') AS level, session_id, question_no,
       count(*) FILTER (speaker = 'assistant') AS replies,
       coalesce(sum(token_counts.prompt_tokens), 0)::BIGINT AS prompt_tokens,
       coalesce(sum(token_counts.completion_tokens), 0)::BIGINT AS completion_tokens,
       coalesce(sum(token_counts.total_tokens), 0)::BIGINT AS total_tokens
FROM (SELECT DISTINCT * FROM agent_messages)
GROUP BY session_id, ROLLUP (question_no)
