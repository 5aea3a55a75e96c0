WITH RECURSIVE extracts AS (
  SELECT DISTINCT ON (customer_id, extracted_at) * FROM marketing_extracts
  ORDER BY customer_id, extracted_at, updated_at DESC
), extract_times AS (
  SELECT extracted_at, row_number() OVER (ORDER BY extracted_at) AS n
  FROM (SELECT DISTINCT extracted_at FROM marketing_extracts)
), numbered AS (
  SELECT * FROM extracts JOIN extract_times USING (extracted_at)
), unchanged AS (
  SELECT * FROM numbered WHERE n = (SELECT max(n) FROM extract_times)
  UNION ALL
  SELECT e.* FROM unchanged u
  JOIN numbered e
    ON e.customer_id = u.customer_id AND e.n = u.n - 1 AND e.status IS NOT DISTINCT FROM u.status
)
SELECT customer_id, status, min(extracted_at) AS changed_at FROM unchanged GROUP BY ALL
