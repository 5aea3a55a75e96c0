SELECT transaction_id, transaction_timestamp AS at_dt, at_dt::DATE AS at_date,
       strftime(at_dt, '%Y-%m-%d') AS at_ds,
       replace(strftime(at_dt, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '') AS at_ts,
       at_ts || '+00:00' AS at_tstz, epoch_us(at_dt) // 1000 AS at_millis,
       at_millis / 1000 AS at_epoch, hour(at_dt)::INT AS at_hour
FROM purchases
