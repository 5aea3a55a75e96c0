SELECT customer_id, count(*) AS purchase_count, sum(transaction_amount)::DECIMAL(20, 2) AS amount,
       max(transaction_timestamp) AS last_purchase
FROM purchases
WHERE transaction_timestamp >= '2024-01-01' AND transaction_timestamp < '2024-04-01'
GROUP BY customer_id
