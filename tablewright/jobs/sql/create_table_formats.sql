SELECT storage_format, date_trunc('month', transaction_timestamp)::DATE AS sale_month,
       count(*) AS row_count, sum(transaction_amount)::DECIMAL(20, 2) AS amount,
       count(*) FILTER (payment_method IS NULL) AS null_methods,
       count(*) FILTER (payment_method = '') AS empty_methods,
       count(DISTINCT currency) AS currency_count, max(transaction_timestamp) AS last_timestamp
FROM purchases, unnest(['parquet', 'orc', 'json', 'csv']) t(storage_format)
GROUP BY ALL
