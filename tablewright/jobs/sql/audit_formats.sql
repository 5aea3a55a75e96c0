SELECT 'valid_uuid' AS audit_name, id AS row_key, id AS checked_value FROM customer_details
  WHERE NOT regexp_full_match(
    lower(id), '[0-9a-f]{8}-[0-9a-f]{4}-[1-5][0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}')
UNION ALL SELECT 'valid_email', id, email FROM customer_details
  WHERE NOT regexp_full_match(email, '[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9.-]+')
UNION ALL SELECT 'valid_url', row_id, source_url FROM loader_rows
  WHERE NOT regexp_full_match(source_url, '(https?|ftp)://[^[:space:]/$.?#].[^[:space:]]*')
UNION ALL SELECT 'valid_http_method', row_id, http_method FROM loader_rows
  WHERE http_method NOT IN
    ('GET', 'POST', 'PUT', 'DELETE', 'PATCH', 'HEAD', 'OPTIONS', 'TRACE', 'CONNECT')
