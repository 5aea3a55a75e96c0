WITH texts AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM documents
), places AS (
  SELECT doc_id, place, CASE
      WHEN ahead = ['gnu', 'general', 'public', 'license'] THEN 'gpl'
      WHEN ahead[:2] = ['apache', 'license'] THEN 'apache'
      WHEN ahead[:2] = ['cc', 'by'] THEN 'cc-by'
      WHEN ahead[:2] = ['mit', 'license'] THEN 'mit'
    END AS label
  FROM (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place
                            ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
  )
), found AS (
  SELECT doc_id, count(*) AS places, min(place) AS first_word, max(place) AS last_word,
         string_agg(DISTINCT label, ',' ORDER BY label) AS labels
  FROM places WHERE label IS NOT NULL GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_base, first_word, last_word,
       coalesce(labels, '') AS base_labels
FROM texts LEFT JOIN found USING (doc_id)
