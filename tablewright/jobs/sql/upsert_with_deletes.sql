WITH latest AS (
  SELECT DISTINCT ON (transaction_id) * FROM purchases ORDER BY transaction_id, loaded_at DESC
)
SELECT * FROM latest
WHERE loaded_at < '2024-03-01' OR payment_method IS NOT NULL
   OR transaction_id NOT IN (SELECT transaction_id FROM purchases WHERE loaded_at < '2024-03-01')
