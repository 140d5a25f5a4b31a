-- Documents and lines of each case-folded word.
WITH tokens AS (
  SELECT doc_id, line_no, lower(unnest(regexp_extract_all(line, '[A-Za-z0-9_]+'))) AS word FROM doc_lines
)
SELECT word, doc_id, COUNT(*) AS occurrences, list_sort(list(DISTINCT line_no)) AS line_nos
FROM tokens
GROUP BY word, doc_id
