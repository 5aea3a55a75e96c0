WITH shown(stage, environment, wanted, factor, first_day, seen_before) AS (
  SELECT unnest(['variable', 'wrong', 'corrected', 'reverted']), 'prod', 'USD', 1,
         DATE '2024-01-01', TIMESTAMP '2024-04-01'
  UNION ALL
  SELECT 'corrected', 'dev', 'USD', 100, DATE '2024-03-25', TIMESTAMP 'infinity'
  UNION ALL
  VALUES ('variable', 'dev', 'EUR', 1, DATE '2024-03-01', TIMESTAMP 'infinity'),
         ('wrong', 'dev', 'USD', 10, DATE '2024-03-01', TIMESTAMP 'infinity'),
         ('promoted', 'prod', 'USD', 100, DATE '2024-01-01', TIMESTAMP 'infinity'),
         ('promoted', 'dev', 'USD', 100, DATE '2024-01-01', TIMESTAMP 'infinity'),
         ('reverted', 'dev', 'USD', 100, DATE '2024-01-01', TIMESTAMP 'infinity')
), days AS (
  SELECT stage, environment, transaction_timestamp::DATE AS sale_date, count(*) AS sales,
         count(DISTINCT product_id) AS products, sum(transaction_amount * factor) AS amount
  FROM purchases JOIN shown ON currency = wanted AND loaded_at < seen_before
  WHERE sale_date BETWEEN first_day AND DATE '2024-03-31'
  GROUP BY ALL
)
SELECT stage, environment, unnest(['sales', 'products', 'days']) AS model_name, sale_date,
       unnest([sales, products, 1]) AS row_count, amount::DECIMAL(20, 2) AS amount
FROM days
