WITH latest AS (
  SELECT *, {time: transaction_timestamp, id: transaction_id, method: payment_method} AS placed
  FROM purchases QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1
)
SELECT transaction_id, product_id,
  sum(transaction_amount) OVER recent::DECIMAL(20, 2) AS recent_amount,
  first_value(payment_method) OVER recent AS recent_first_method,
  first_value(payment_method IGNORE NULLS) OVER recent AS recent_first_known,
  count(*) OVER one_day AS day_count,
  sum(transaction_amount) OVER one_day::DECIMAL(20, 2) AS day_amount,
  (min(placed) OVER one_day).method AS day_first_method,
  (min(placed) FILTER (payment_method IS NOT NULL) OVER one_day).method AS day_first_known
FROM latest
WINDOW
  recent AS (PARTITION BY product_id ORDER BY transaction_timestamp, transaction_id ROWS 4 PRECEDING),
  one_day AS (PARTITION BY product_id ORDER BY transaction_timestamp RANGE INTERVAL 24 HOURS PRECEDING)
