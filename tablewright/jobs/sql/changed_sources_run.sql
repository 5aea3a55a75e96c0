WITH models(model_name, reads_lines, reads_orders, reasons) AS (
  VALUES ('line_days', true, false, ['never_built', 'fresh', 'source_changed', 'fresh', 'fresh']),
         ('order_days', false, true, ['never_built', 'fresh', 'fresh', 'source_changed', 'fresh']),
         ('line_months', true, false, ['never_built', 'fresh', 'upstream_due', 'fresh', 'fresh']),
         ('activity', true, true, ['never_built', 'fresh', 'upstream_due', 'upstream_due', 'fresh'])
), runs AS (
  SELECT *, run_no > 2 AS sees_late_rows FROM models, unnest([1, 2, 3, 4, 5]) AS numbers(run_no)
), seen AS (
  SELECT run_no, model_name, event_date
  FROM runs, order_items WHERE reads_lines AND (sees_late_rows OR loaded_at < '2024-03-01')
  UNION ALL
  SELECT run_no, model_name, event_date FROM runs, dine_orders WHERE reads_orders
)
SELECT run_no, model_name, reasons[run_no] AS reason,
  count(DISTINCT date_trunc(if(model_name = 'line_months', 'month', 'day'), event_date)) AS row_count,
  count(event_date) AS total
FROM runs LEFT JOIN seen USING (run_no, model_name)
GROUP BY run_no, model_name, reason
