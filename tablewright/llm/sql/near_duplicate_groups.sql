WITH RECURSIVE texts AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS words
  FROM documents
), shingles AS (
  SELECT DISTINCT doc_id, unnest(
    list_zip(words, words[2:], words[3:], words[4:], words[5:])[:greatest(len(words) - 4, 1)]
  ) AS shingle
  FROM texts
), sizes AS (
  SELECT doc_id, count(shingle) AS n_shingles
  FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), links AS (
  SELECT one, other
  FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
  JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
  WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
), reachable(doc_id, reached) AS (
  SELECT doc_id, doc_id FROM texts
  UNION
  SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = component_id AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
