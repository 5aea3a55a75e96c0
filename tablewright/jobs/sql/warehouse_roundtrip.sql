SELECT * FROM purchases
WHERE transaction_timestamp >= '2024-02-01' AND transaction_timestamp < '2024-04-01'
