WITH domains (number, domain, keywords) AS (
    VALUES (1, 'service', 'service support complaint call agent csr ticket escalat audit'),
           (2, 'loyalty', 'loyalty reward tier gear points member enroll redeem'),
           (3, 'marketing', 'campaign promo market email engag coupon offer response'),
           (4, 'merchandising', 'product category inventory merchand sku brand price item'),
           (5, 'stores', 'store location operat perform region district sales revenue')
), asked AS (
    SELECT DISTINCT message_id, lower(coalesce(message_text, '')) AS text,
           unnest(range(1, 6)) AS number
    FROM agent_messages WHERE speaker = 'user'
), scored AS (
    SELECT message_id, number, domain,
           len([word FOR word IN string_split(keywords, ' ') IF contains(text, word)])::INT AS score
    FROM asked JOIN domains USING (number)
), ranked AS (
    SELECT *, max(score) OVER (PARTITION BY message_id) AS best,
           (row_number() OVER (PARTITION BY message_id ORDER BY score DESC, number))::INT AS place
    FROM scored
)
SELECT message_id, domain, score, place FROM ranked
WHERE best = 0 OR (score >= 1 AND score >= best - 1 AND place <= 3)
