SELECT DISTINCT id AS customer_id, md5(full_name) AS full_name, md5(email) AS email,
       md5(phone) AS phone, register_ds
FROM customer_details
WHERE register_ds BETWEEN '2022-06-01' AND '2024-03-31'
