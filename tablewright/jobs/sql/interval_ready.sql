WITH days AS (
  SELECT DATE '2024-01-01' + n::INT AS day FROM range(91) t(n)
), grid AS (
  SELECT * FROM (SELECT DISTINCT product_id FROM purchases), days
), arrivals AS (
  SELECT g.product_id, day AS slot_date, count(DISTINCT transaction_id) AS arrived_count
  FROM grid g
  LEFT JOIN purchases p
    ON p.product_id = g.product_id AND transaction_timestamp::DATE = day
   AND loaded_at < day + INTERVAL 30 HOUR
  GROUP BY ALL
)
SELECT *, bool_and(arrived_count >= 1) OVER (PARTITION BY product_id ORDER BY slot_date) AS in_order
FROM arrivals
QUALIFY arrived_count >= 1
