WITH joined AS (
  SELECT id, item_id, array_to_string([
    coalesce(part, '_surrogate_key_null_')
    FOR part IN [id, customer_id, item_id, quantity::VARCHAR, order_ds]
  ], '|') AS fields
  FROM order_item_details
)
SELECT id, item_id, md5(fields) AS md5_key, sha256(fields) AS sha256_key FROM joined
