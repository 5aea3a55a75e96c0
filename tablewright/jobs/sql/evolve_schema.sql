SELECT transaction_id, if(loaded_at >= '2024-03-01', currency, NULL) AS currency,
       transaction_amount::DECIMAL(14, 2) AS transaction_amount,
       if(loaded_at >= '2024-03-01', epoch_us(loaded_at) // 1000000, NULL) AS loaded_at
FROM purchases
