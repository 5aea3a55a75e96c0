WITH latest_purchases AS (
  SELECT DISTINCT ON (transaction_id) * FROM purchases ORDER BY transaction_id, loaded_at DESC
)
SELECT * FROM purchases
WHERE loaded_at < '2024-03-01'
  AND (payment_method = 'wallet' AND transaction_timestamp >= '2024-02-01') IS NOT TRUE
UNION ALL
SELECT * FROM latest_purchases
WHERE payment_method = 'wallet' AND transaction_timestamp >= '2024-02-01'
