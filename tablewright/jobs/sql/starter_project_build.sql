WITH records AS (
  SELECT folder, [
    nullif(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), '')
    FOR raw IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
  ] AS field
  FROM csv_lines WHERE line_no > 1
)
SELECT field[2]::BIGINT AS item_id, count(DISTINCT field[1]::BIGINT) AS num_orders
FROM records
WHERE folder = 'starter_orders' AND TRY_CAST(field[3] AS DATE) BETWEEN '2020-01-01' AND '2024-03-31'
GROUP BY ALL
