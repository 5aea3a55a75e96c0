WITH batches AS (
  SELECT customer_id, waiter_id, date_trunc('month', loaded_at)::DATE AS batch_month,
         count(DISTINCT id) AS order_count, max(event_date) AS last_date
  FROM dine_orders GROUP BY ALL
)
SELECT * FROM batches
QUALIFY customer_id IS NULL OR waiter_id IS NULL
     OR batch_month = max(batch_month) OVER (PARTITION BY customer_id, waiter_id)
