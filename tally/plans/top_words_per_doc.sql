-- Per document, its five commonest case-folded words.
WITH w AS (
  SELECT doc_id, lower(unnest(regexp_extract_all(line, '[A-Za-z0-9_]+'))) AS word FROM doc_lines
), c AS (
  SELECT doc_id, word, count(*) AS count FROM w GROUP BY doc_id, word
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY count DESC, word) AS INTEGER) AS rank FROM c
)
SELECT doc_id, word, count, rank FROM r WHERE rank <= 5
