WITH texts AS (
  SELECT true AS is_item, item_id AS id, text FROM benchmark
  UNION ALL
  SELECT false, doc_id, text FROM documents
), terms AS (
  SELECT is_item, id, term, count(*) AS tf
  FROM (
    SELECT is_item, id, unnest(regexp_extract_all(
      translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM texts
  )
  GROUP BY ALL
), postings AS (
  SELECT id AS doc_id, term, tf, sum(tf) OVER (PARTITION BY id) AS length,
    count(*) OVER (PARTITION BY term) AS df
  FROM terms WHERE NOT is_item
), totals AS (
  SELECT count(DISTINCT doc_id) AS documents, sum(tf) AS all_terms FROM postings
), scores AS (
  SELECT id AS item_id, doc_id,
    sum(
      floor(1000 * ln((2 * documents + 2) / (2 * df + 1)))::BIGINT
      * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * length * documents // all_terms)))
    )::BIGINT AS score
  FROM (SELECT id, term FROM terms WHERE is_item) JOIN postings USING (term), totals
  GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
  doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 50
