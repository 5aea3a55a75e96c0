WITH earlier AS (
  SELECT customer_id, waiter_id FROM dine_orders WHERE event_date < '2024-02-15'
), later AS (
  SELECT customer_id, waiter_id FROM dine_orders WHERE event_date >= '2024-02-15'
)
SELECT *, 'both' AS membership FROM (FROM earlier INTERSECT FROM later)
UNION ALL SELECT *, 'earlier_only' FROM (FROM earlier EXCEPT FROM later)
UNION ALL SELECT *, 'later_only' FROM (FROM later EXCEPT FROM earlier)
