SELECT 'not_empty' AS audit_name, id, full_name AS checked_value FROM customer_details
  WHERE full_name = ''
UNION ALL SELECT 'length_equal', id, zip FROM customer_details WHERE length(zip) <> 5
UNION ALL SELECT 'length_between', id, full_name FROM customer_details
  WHERE length(full_name) NOT BETWEEN 3 AND 40
UNION ALL SELECT 'match_regex', id, phone FROM customer_details
  WHERE NOT regexp_full_match(phone, '(\+999-|\(000\) )[0-9]{3}-[0-9]{4}')
UNION ALL SELECT 'not_match_regex', id, full_name FROM customer_details
  WHERE regexp_matches(full_name, '[ ]{2}|[A-Z]{3}')
UNION ALL SELECT 'match_like', id, email FROM customer_details
  WHERE email NOT LIKE '%@example.%' AND email NOT LIKE '%.test'
UNION ALL SELECT 'not_match_like', id, email FROM customer_details
  WHERE email LIKE 'none@%' OR email LIKE '%+%'
