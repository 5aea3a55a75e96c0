WITH RECURSIVE extracts AS (
  SELECT DISTINCT ON (customer_id, extracted_at) * FROM marketing_extracts
  ORDER BY customer_id, extracted_at, updated_at DESC
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at) AS n FROM extracts
), states AS (
  SELECT customer_id, status, updated_at, 0::BIGINT AS stale_count, n FROM numbered WHERE n = 1
  UNION ALL
  SELECT t.customer_id,
         if(s.status IS NOT NULL AND s.updated_at > t.updated_at, s.status, t.status),
         greatest(s.updated_at, t.updated_at),
         t.stale_count + (s.updated_at < t.updated_at)::INT,
         s.n
  FROM states t JOIN numbered s ON s.customer_id = t.customer_id AND s.n = t.n + 1
)
SELECT DISTINCT ON (customer_id) * EXCLUDE (n) FROM states ORDER BY customer_id, n DESC
