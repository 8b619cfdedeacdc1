WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL SELECT DISTINCT true, item_id, text FROM benchmark
), terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf FROM terms WHERE NOT is_item GROUP BY ALL
), lengths AS (
    SELECT doc_id, 75 + 25 * sum(tf) * count(*) OVER () // sum(sum(tf)) OVER () AS m
    FROM postings GROUP BY doc_id
), weights AS (
    SELECT term,
           floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings GROUP BY term
), scores AS (
    SELECT id AS item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 12 * m)))::BIGINT AS score
    FROM terms JOIN postings USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id)
    WHERE is_item GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 20
