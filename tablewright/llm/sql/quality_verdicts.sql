WITH texts AS (
  SELECT doc_id, coalesce(text, '') AS whole,
         regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
         [line FOR line IN string_split(whole, chr(10))
          IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
  FROM documents
), windows AS (
  SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
         unnest(list_zip(words, words[2:], words[3:])) AS three_words
  FROM texts
), repeated AS (
  SELECT doc_id, start FROM windows WHERE start IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY doc_id, three_words) > 1
), covered AS (
  SELECT doc_id, count(DISTINCT place) AS repeats
  FROM (SELECT doc_id, unnest([start, start + 1, start + 2]) AS place FROM repeated)
  GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeats, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
