SELECT 'not_null' AS audit_name, transaction_id, loaded_at FROM purchases
  WHERE payment_method IS NULL OR currency IS NULL
UNION ALL SELECT 'accepted_values', transaction_id, loaded_at FROM purchases
  WHERE currency NOT IN ('USD', 'EUR', 'GBP')
UNION ALL SELECT 'not_accepted_values', transaction_id, loaded_at FROM purchases
  WHERE payment_method IN ('test', '')
UNION ALL SELECT 'range_inclusive', transaction_id, loaded_at FROM purchases
  WHERE transaction_amount NOT BETWEEN 0 AND 5000
UNION ALL SELECT 'range_exclusive', transaction_id, loaded_at FROM purchases
  WHERE payment_method = 'card' AND transaction_amount <= 0
UNION ALL SELECT 'forall', transaction_id, loaded_at FROM purchases
  WHERE loaded_at > transaction_timestamp + INTERVAL 72 HOUR
     OR payment_method = 'voucher' AND transaction_amount > 500
