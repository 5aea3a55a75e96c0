WITH sales AS (
  SELECT date_trunc('month', transaction_timestamp)::DATE AS sale_month, currency, transaction_id,
         transaction_amount, loaded_at
  FROM purchases
), batch AS (
  SELECT * FROM (
    SELECT DISTINCT ON (transaction_id) * FROM sales ORDER BY transaction_id, loaded_at DESC
  )
  WHERE sale_month >= '2024-02-01' AND (currency IS NULL OR currency <> 'GBP')
)
SELECT * FROM sales s
WHERE loaded_at < '2024-03-01' AND NOT EXISTS (
  SELECT 1 FROM batch b
  WHERE b.sale_month = s.sale_month AND b.currency IS NOT DISTINCT FROM s.currency
)
UNION ALL
SELECT * FROM batch
