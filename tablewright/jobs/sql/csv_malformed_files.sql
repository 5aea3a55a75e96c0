WITH lines_with_commas AS (
  SELECT *, if(folder = 'staff_shifts', translate(line_text, ';,', ',;'), line_text) || ',' AS body
  FROM csv_lines
), shapes AS (
  SELECT folder, file_name, line_no,
         len(regexp_extract_all(body, '("(?:[^"]|"")*")?[^,]*,')) AS width,
         NOT regexp_full_match(body, '(("(?:[^"]|"")*")?([^",][^,]*)?,)*') AS is_open
  FROM lines_with_commas
), judged AS (
  SELECT *, line_no > 1 AND (is_open OR width > max(if(line_no = 1, width, NULL))
                                                OVER (PARTITION BY file_name)) AS is_bad
  FROM shapes
)
SELECT folder, file_name, count(*) FILTER (line_no > 1) AS record_count,
       count(*) FILTER (is_bad) AS malformed_count, min(line_no) FILTER (is_bad) AS first_bad_line,
       if(malformed_count = 0, record_count, 0) AS loaded_count
FROM judged
GROUP BY folder, file_name
