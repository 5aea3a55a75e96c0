WITH latest_purchases AS (
  SELECT DISTINCT ON (transaction_id) * FROM purchases ORDER BY transaction_id, loaded_at DESC
), months AS (
  SELECT customer_id, product_id,
         sum(transaction_amount) FILTER (strftime(transaction_timestamp, '%Y-%m') = '2024-02') feb,
         sum(transaction_amount) FILTER (strftime(transaction_timestamp, '%Y-%m') = '2024-03') mar
  FROM latest_purchases GROUP BY customer_id, product_id
)
SELECT customer_id, product_id, feb::DECIMAL(20, 2) AS feb_amount, mar::DECIMAL(20, 2) AS mar_amount,
       coalesce(feb + mar, feb, mar)::DECIMAL(20, 2) AS total_amount,
       coalesce(mar - feb, mar, -feb)::DECIMAL(20, 2) AS change_amount,
       mar / nullif(feb, 0) AS ratio
FROM months
