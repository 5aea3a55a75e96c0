WITH latest_purchases AS (
  SELECT DISTINCT ON (transaction_id) * FROM purchases ORDER BY transaction_id, loaded_at DESC
), earlier AS (
  SELECT DISTINCT ON (transaction_id) * FROM purchases WHERE loaded_at < '2024-03-01'
  ORDER BY transaction_id, loaded_at DESC
), pairs AS (
  SELECT CASE WHEN t.loaded_at IS NULL THEN 'source_only'
              WHEN s.loaded_at IS NULL THEN 'target_only'
              WHEN (s.product_id, s.customer_id, s.transaction_amount, s.transaction_timestamp,
                    s.payment_method, s.currency) IS DISTINCT FROM
                   (t.product_id, t.customer_id, t.transaction_amount, t.transaction_timestamp,
                    t.payment_method, t.currency) THEN 'common_rows' END AS sample_type,
         transaction_id, s.transaction_amount AS s_amount, t.transaction_amount AS t_amount,
         s.payment_method AS s_method, t.payment_method AS t_method
  FROM earlier s
  FULL JOIN (SELECT * FROM latest_purchases WHERE transaction_amount > 0) t USING (transaction_id)
)
SELECT * FROM pairs WHERE sample_type IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sample_type ORDER BY transaction_id) <= 20
