WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang,
    regexp_extract_all(unnest(regexp_split_to_array(
      translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS words
  FROM documents
), occurrences AS (
  SELECT lang, unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS words
  FROM pieces, range(1, 5) AS widths(width)
), counts AS (
  SELECT lang, words, array_to_string(words, ' ') AS phrase, count(*) AS a
  FROM occurrences GROUP BY ALL HAVING a >= 30
), cuts AS (
  SELECT *, unnest(range(1, len(words))) AS k FROM counts
), scored AS (
  SELECT cuts.lang, cuts.phrase, cuts.a, head.a AS l, rest.a AS r,
    (2000000::HUGEINT * cuts.a // (head.a + rest.a))::BIGINT AS score
  FROM cuts
  JOIN counts head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
  JOIN counts rest ON rest.lang = cuts.lang AND rest.words = cuts.words[k + 1:]
  QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
), inside AS (
  SELECT lang, a, array_to_string(words[i : i + width - 1], ' ') AS phrase
  FROM counts, range(1, 4) AS starts(i), range(2, 4) AS widths(width)
  WHERE width < len(words) AND i + width - 1 <= len(words)
), totals AS (
  SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
  phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang)
WHERE NOT EXISTS (
  FROM inside
  WHERE inside.lang = scored.lang AND inside.phrase = scored.phrase AND 100 * inside.a >= 80 * scored.a
)
QUALIFY rank <= 2000
