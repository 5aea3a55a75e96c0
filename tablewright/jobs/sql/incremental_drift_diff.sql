WITH figures AS (
  SELECT customer_id, event_date,
         nullif(count(DISTINCT id) FILTER (loaded_at < event_date + 3), 0) AS incremental_orders,
         count(DISTINCT id) AS full_orders,
         max(end_ts) FILTER (loaded_at < event_date + 3) AS incremental_end_ts,
         max(end_ts) AS full_end_ts
  FROM dine_orders GROUP BY customer_id, event_date
)
SELECT customer_id, event_date, if(incremental_orders IS NULL, 'missing', 'changed') AS drift,
       incremental_orders, full_orders, incremental_end_ts, full_end_ts
FROM figures
WHERE incremental_orders IS DISTINCT FROM full_orders
   OR incremental_end_ts IS DISTINCT FROM full_end_ts
