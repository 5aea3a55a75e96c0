WITH typical AS (
  SELECT avg(quantity) AS mean, stddev_samp(quantity) AS spread FROM order_items WHERE quantity > 0
)
SELECT id, quantity, (quantity - mean) / nullif(spread, 0) AS z_score
FROM order_items, typical
WHERE abs(z_score) > 3
