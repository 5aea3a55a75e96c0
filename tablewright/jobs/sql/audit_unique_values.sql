SELECT column_name, column_value,
       row_number() OVER (PARTITION BY column_name, column_value
                          ORDER BY register_ds NULLS LAST, id) AS occurrence,
       id, register_ds
FROM (
  SELECT unnest(['id', 'email']) AS column_name, unnest([id, email]) AS column_value, *
  FROM customer_details
)
QUALIFY occurrence > 1
