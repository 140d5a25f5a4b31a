-- Case-folded counts of adjacent word pairs within each line.
WITH w AS (
  SELECT list_transform(regexp_extract_all(line, '[A-Za-z0-9_]+'), lambda x: lower(x)) AS words FROM doc_lines
), p AS (
  SELECT words, unnest(range(1, len(words))) AS i FROM w
)
SELECT words[i] AS first, words[i + 1] AS second, count(*) AS count FROM p GROUP BY ALL
