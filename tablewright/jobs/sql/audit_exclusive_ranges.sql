WITH paired AS (
  SELECT customer_id, id, start_ts, end_ts,
         lead(start_ts) OVER (PARTITION BY customer_id
                              ORDER BY start_ts NULLS FIRST, end_ts NULLS FIRST, id) next_start_ts
  FROM dine_orders
)
SELECT *, CASE WHEN start_ts IS NULL OR end_ts IS NULL THEN 'null_bound'
               WHEN start_ts > end_ts THEN 'inverted'
               WHEN end_ts > next_start_ts THEN 'overlap' END AS problem
FROM paired
WHERE problem IS NOT NULL
