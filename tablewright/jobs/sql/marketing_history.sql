WITH extracts AS (
  SELECT DISTINCT ON (customer_id, extracted_at) * FROM marketing_extracts
  ORDER BY customer_id, extracted_at, updated_at DESC
), versions AS (
  SELECT customer_id, status, updated_at,
         if(row_number() OVER w = 1, TIMESTAMP '1970-01-01', updated_at) AS valid_from,
         lead(updated_at) OVER w AS valid_to
  FROM extracts e
  WHERE NOT EXISTS (
    SELECT 1 FROM extracts p
    WHERE p.customer_id = e.customer_id AND p.extracted_at < e.extracted_at
      AND p.updated_at >= e.updated_at
  )
  WINDOW w AS (PARTITION BY customer_id ORDER BY extracted_at)
)
SELECT * FROM versions
