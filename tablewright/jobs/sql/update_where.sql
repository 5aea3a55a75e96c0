SELECT id, customer_id, waiter_id, if(is_swapped, end_ts, start_ts) AS start_ts,
       if(is_swapped, start_ts, end_ts) AS end_ts, event_date, loaded_at
FROM (SELECT *, event_date >= '2024-02-01' AND end_ts < start_ts AS is_swapped FROM dine_orders)
