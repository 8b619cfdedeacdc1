WITH RECURSIVE words AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS w
  FROM documents
), sets AS (
  SELECT doc_id, list_distinct(
    [array_to_string(w[i:i + 3], ' ') FOR i IN generate_series(1, greatest(len(w) - 3, least(len(w), 1)))]
  ) AS shingles
  FROM words
), postings AS (
  SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
  SELECT x.doc_id AS a, y.doc_id AS b
  FROM postings x JOIN postings y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id
  GROUP BY x.doc_id, y.doc_id, x.size, y.size
  HAVING 100 * count(*) >= 85 * (x.size + y.size - count(*))
), reachable(doc_id, other) AS (
  SELECT doc_id, doc_id FROM documents
  UNION
  SELECT a, other FROM reachable JOIN links ON b = doc_id WHERE other < a
)
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(other) FROM reachable r WHERE r.doc_id = sets.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sets
