WITH extract_times AS (
  SELECT extracted_at, row_number() OVER (ORDER BY extracted_at) AS n
  FROM (SELECT DISTINCT extracted_at FROM marketing_extracts)
), numbered AS (
  SELECT * FROM marketing_extracts JOIN extract_times USING (extracted_at)
), expected AS (
  SELECT n + 1 AS n, customer_id, status FROM numbered
), actual AS (
  SELECT n, customer_id, status FROM numbered WHERE n > 1
), gaps AS (
  SELECT *, 'missing' AS difference FROM (FROM expected EXCEPT ALL FROM actual)
  UNION ALL
  SELECT *, 'unexpected' FROM (FROM actual EXCEPT ALL FROM expected)
)
SELECT extracted_at, customer_id, status, difference, count(*) AS copies
FROM gaps JOIN extract_times USING (n)
GROUP BY ALL
