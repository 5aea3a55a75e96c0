WITH latest AS (
  SELECT *, if(end_ts >= start_ts, (end_ts::HUGEINT - start_ts) // 60, NULL) AS minutes
  FROM dine_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
)
SELECT waiter_id, event_date, count(*) AS order_count, count(minutes) AS timed_count,
       sum(minutes)::BIGINT AS total_minutes
FROM latest WHERE waiter_id IS NOT NULL
GROUP BY ALL
