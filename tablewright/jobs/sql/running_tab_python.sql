WITH RECURSIVE entries AS MATERIALIZED (
  SELECT transaction_id, customer_id, transaction_amount AS amount,
    row_number() OVER (PARTITION BY customer_id ORDER BY transaction_timestamp, transaction_id) AS entry_no
  FROM (FROM purchases QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at DESC) = 1)
), tabs(transaction_id, customer_id, entry_no, billed, balance) AS (
  SELECT DISTINCT NULL::TEXT, customer_id, 0::BIGINT, 0::DECIMAL(20, 2), 0::DECIMAL(20, 2) FROM entries
  UNION ALL
  SELECT next.transaction_id, next.customer_id, next.entry_no,
    if(balance + amount >= 500, balance + amount, 0), if(balance + amount >= 500, 0, balance + amount)
  FROM tabs JOIN entries next ON next.customer_id = tabs.customer_id AND next.entry_no = tabs.entry_no + 1
)
FROM tabs WHERE entry_no > 0
