WITH counted AS (
  SELECT transaction_timestamp AS sold_at, transaction_amount FROM purchases
  WHERE sold_at >= '2024-01-01' AND sold_at < '2024-03-01'
    AND (loaded_at < '2024-03-01' OR sold_at >= '2024-02-20 10:00' AND sold_at < '2024-02-28 14:00')
), rollups AS (
  SELECT table_name, date_trunc(table_name, sold_at) AS period_start, count(*) AS purchase_count,
         sum(transaction_amount) AS amount
  FROM counted, unnest(['hour', 'day', 'month']) t(table_name)
  GROUP BY ALL
), figures AS (
  SELECT * FROM rollups
  UNION ALL
  SELECT 'running', period_start, sum(purchase_count) OVER w, sum(amount) OVER w
  FROM rollups WHERE table_name = 'day'
  WINDOW w AS (ORDER BY period_start)
), ranges(table_name, low, high) AS (
  VALUES ('hour', '2024-02-20 10:00', '2024-02-28 14:00'), ('day', '2024-02-20', '2024-02-29'),
         ('month', '2024-02-01', '2024-03-01'), ('running', '2024-02-20', '2024-03-01')
)
SELECT table_name, period_start, purchase_count::BIGINT AS purchase_count,
       amount::DECIMAL(20, 2) AS amount,
       period_start >= low::TIMESTAMP AND period_start < high::TIMESTAMP AS restated
FROM figures JOIN ranges USING (table_name)
