SELECT if(currency = 'USD', 'prod', 'dev') AS environment, transaction_id, payment_method,
       customer_id AS account_id, transaction_timestamp::DATE AS sale_date,
       transaction_amount::DECIMAL(14, 2) AS amount
FROM purchases
WHERE currency IN ('USD', 'EUR')
