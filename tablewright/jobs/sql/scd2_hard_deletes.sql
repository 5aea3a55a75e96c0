-- Steps every customer through the extracts, carrying the open version and the last closing time.
WITH RECURSIVE extracts AS (
  SELECT DISTINCT ON (customer_id, extracted_at) * FROM marketing_extracts
  ORDER BY customer_id, extracted_at, updated_at DESC
), extract_times AS (
  SELECT extracted_at, row_number() OVER (ORDER BY extracted_at) AS n
  FROM (SELECT DISTINCT extracted_at FROM marketing_extracts)
), states AS (
  SELECT DISTINCT customer_id, 0::BIGINT AS n, NULL::TIMESTAMP AS opened_by,
         NULL::TIMESTAMP AS open_updated_at, NULL::TIMESTAMP AS opened_from,
         NULL::TIMESTAMP AS closed_version, NULL::TIMESTAMP AS closed_at,
         NULL::TIMESTAMP AS last_closed_at
  FROM extracts
  UNION ALL
  SELECT customer_id, n,
         CASE WHEN opens THEN extracted_at WHEN closes_at IS NULL THEN opened_by END,
         CASE WHEN opens THEN updated_at WHEN closes_at IS NULL THEN open_updated_at END,
         CASE WHEN NOT opens THEN NULL
              WHEN opened_by IS NOT NULL THEN updated_at
              WHEN last_closed_at IS NULL THEN TIMESTAMP '1970-01-01'
              ELSE greatest(last_closed_at, updated_at) END,
         if(closes_at IS NULL, NULL, opened_by), closes_at, greatest(last_closed_at, closes_at)
  FROM (
    SELECT s.customer_id, t.n, t.extracted_at, e.updated_at, opened_by, open_updated_at,
           last_closed_at,
           e.updated_at IS NOT NULL AND (opened_by IS NULL OR e.updated_at > open_updated_at) opens,
           CASE WHEN opened_by IS NULL THEN NULL
                WHEN e.updated_at IS NULL THEN t.extracted_at
                WHEN e.updated_at > open_updated_at THEN e.updated_at END AS closes_at
    FROM states s
    JOIN extract_times t ON t.n = s.n + 1
    LEFT JOIN extracts e ON e.customer_id = s.customer_id AND e.extracted_at = t.extracted_at
  )
)
SELECT e.*, o.opened_from AS valid_from, c.closed_at AS valid_to
FROM extracts e
JOIN states o ON o.customer_id = e.customer_id AND o.opened_by = e.extracted_at
LEFT JOIN states c ON c.customer_id = e.customer_id AND c.closed_version = e.extracted_at
WHERE o.opened_from IS NOT NULL
