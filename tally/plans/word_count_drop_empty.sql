-- Case-folded word counts without the empty word.
WITH w AS (SELECT unnest(regexp_extract_all(line, '[A-Za-z0-9_]+')) AS word FROM doc_lines)
SELECT lower(word) AS word, count(*) AS count FROM w GROUP BY 1
