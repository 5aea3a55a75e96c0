WITH texts AS (
  SELECT [
    if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw)
    FOR raw IN regexp_extract_all(line_text || ';', '("(?:[^"]|"")*"|[^;]*);', 1)
  ] AS parts
  FROM csv_lines WHERE folder = 'staff_shifts' AND line_no > 1
), records AS (
  SELECT [if(part IN ('', 'NA', 'N/A', 'NULL'), NULL, part) FOR part IN parts] AS field FROM texts
)
SELECT field[1]::BIGINT AS shift_id, field[2]::BIGINT AS waiter_id, field[3]::DATE AS work_date,
       field[4]::TIMESTAMP AS clock_in,
       coalesce(lower(field[5]) IN ('true', '1', 't', 'y', 'yes', 'on'), false) AS on_call,
       field[6] AS station, nullif(field[7], '-')::DECIMAL(10, 2) AS tips, field[8] AS note
FROM records
