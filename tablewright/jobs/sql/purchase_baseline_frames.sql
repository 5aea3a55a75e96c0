WITH latest AS (
  FROM purchases QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1
)
SELECT transaction_id, product_id, transaction_amount,
  count(*) OVER baseline AS baseline_count,
  sum(transaction_amount) OVER baseline::DOUBLE / nullif(baseline_count, 0) AS baseline_mean,
  max(transaction_amount) OVER baseline AS baseline_max,
  coalesce(transaction_amount > baseline_max, false) AS is_above_baseline
FROM latest
WINDOW baseline AS (
  PARTITION BY product_id ORDER BY transaction_timestamp
  RANGE BETWEEN INTERVAL 8 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
