WITH flagged AS (
  SELECT id, lat,
         regexp_full_match(coalesce(full_name, ''), ' *') AS full_name_blank,
         regexp_full_match(coalesce(email, ''), ' *') AS email_blank,
         regexp_full_match(coalesce(phone, ''), ' *') AS phone_blank,
         regexp_full_match(coalesce(zip, ''), ' *') AS zip_blank,
         full_name_blank::INT + email_blank::INT + phone_blank::INT + zip_blank::INT AS blank_count
  FROM customer_details WHERE register_ds >= '2023-01-01'
)
SELECT * EXCLUDE (lat) FROM flagged WHERE blank_count > 0 OR lat IS NULL
