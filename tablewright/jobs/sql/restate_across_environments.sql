WITH shown AS (
  SELECT *,
    model_name != 'lines' AND (environment = 'dev' OR stage = 'promoted') AS is_changed,
    is_changed AND stage = 'restated' AS is_stale
  FROM unnest(['restated', 'caught_up', 'promoted']) AS stages(stage),
       unnest(['prod', 'dev']) AS environments(environment),
       unnest(['lines', 'item_days', 'item_months']) AS models(model_name)
  WHERE is_changed OR model_name != 'item_months'
), lines AS (
  SELECT *, event_date BETWEEN '2024-02-20' AND '2024-02-27' AS is_restated
  FROM order_items WHERE event_date BETWEEN '2024-01-01' AND '2024-02-29'
)
SELECT stage, environment, model_name,
  if(model_name = 'item_months', date_trunc('month', event_date)::DATE, event_date) AS period_start,
  if(model_name = 'lines', count(*), count(DISTINCT [item_id])) AS row_count,
  sum(quantity)::BIGINT AS quantity,
  bool_or(is_stale AND if(model_name = 'item_months', month(event_date) = 2, is_restated)) AS is_due
FROM lines, shown
WHERE (loaded_at < '2024-03-01' OR (is_restated AND NOT is_stale))
  AND (NOT is_changed OR quantity > 0)
GROUP BY stage, environment, model_name, period_start
