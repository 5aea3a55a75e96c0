WITH runs(run_no, run_day) AS (VALUES (1, DATE '2024-03-01'), (2, DATE '2024-04-01')),
ready AS (
  SELECT event_date, run_no, count(*) AS order_rows, count(DISTINCT waiter_id) AS waiters
  FROM dine_orders JOIN runs ON loaded_at < run_day AND event_date + 7 <= run_day
  GROUP BY event_date, run_no
  QUALIFY run_no = min(run_no) OVER (PARTITION BY event_date)
), days AS (
  SELECT *,
         if(bool_and(run_no IS NOT NULL) OVER so_far, max(run_no) OVER so_far, NULL) AS summed_by,
         sum(order_rows) OVER so_far AS total
  FROM (SELECT DATE '2024-01-01' + range::INT AS event_date FROM range(91))
  LEFT JOIN ready USING (event_date)
  WINDOW so_far AS (ORDER BY event_date)
)
SELECT 'orders' AS model_name, event_date, run_no, order_rows AS figure FROM days
UNION ALL
SELECT 'waiters', event_date, run_no, waiters FROM days
UNION ALL
SELECT 'running', event_date, summed_by, if(summed_by IS NULL, NULL, total::BIGINT) FROM days
