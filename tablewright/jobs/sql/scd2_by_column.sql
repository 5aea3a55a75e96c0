WITH extracts AS (
  SELECT DISTINCT ON (customer_id, extracted_at) * FROM marketing_extracts
  ORDER BY customer_id, extracted_at, updated_at DESC
), changes AS (
  SELECT * FROM extracts
  WINDOW w AS (PARTITION BY customer_id ORDER BY extracted_at)
  QUALIFY row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w
)
SELECT customer_id, status,
       if(extracted_at = (SELECT min(extracted_at) FROM extracts), TIMESTAMP '1970-01-01',
          extracted_at) AS valid_from,
       lead(extracted_at) OVER (PARTITION BY customer_id ORDER BY extracted_at) AS valid_to,
       valid_to IS NULL AS is_current
FROM changes
