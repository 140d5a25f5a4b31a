-- The three commonest words with case kept, ties by word.
WITH w AS (
  SELECT unnest(CASE WHEN line = '' OR regexp_matches(line, '^[^A-Za-z0-9_]+[A-Za-z0-9_]')
                     THEN list_prepend('', regexp_extract_all(line, '[A-Za-z0-9_]+'))
                     ELSE regexp_extract_all(line, '[A-Za-z0-9_]+') END) AS word
  FROM doc_lines
)
SELECT word, count(*) AS count FROM w GROUP BY word ORDER BY count DESC, word LIMIT 3
