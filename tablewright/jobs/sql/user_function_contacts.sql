WITH blanks AS (
  SELECT ' ' || chr(9) || chr(13) || chr(10) AS characters
)
SELECT id,
       nullif(translate(trim(email, characters),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') clean_email,
       CASE WHEN clean_email LIKE '%@%' THEN string_split(clean_email, '@')[-1] END AS email_domain,
       nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone_digits,
       nullif(length(trim(full_name, characters)), 0)::INT AS name_length,
       concat_ws('|', clean_email, phone_digits) AS contact
FROM customer_details, blanks
