WITH sales AS (
  SELECT *, date_trunc('hour', transaction_timestamp) AS sale_hour,
    isodow(sale_hour) > 5 OR (isodow(sale_hour) = 3 AND hour(sale_hour) IN (0, 19)) AS is_redone
  FROM purchases WHERE sale_hour >= '2024-01-01' AND sale_hour < '2024-04-01'
)
SELECT sale_hour, product_id, count(*) AS purchase_count,
       sum(transaction_amount)::DECIMAL(20, 2) AS amount, if(is_redone, 'repair', 'earlier') AS built_by
FROM sales WHERE is_redone OR loaded_at < transaction_timestamp + INTERVAL 6 HOURS
GROUP BY ALL
