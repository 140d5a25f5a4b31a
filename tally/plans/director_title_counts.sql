-- Titles per trimmed director name and kind, each name once per title.
WITH c AS (
  SELECT kind, unnest(list_distinct(list_filter(
           list_transform(string_split(director, ','), lambda e: trim(e, ' ')), lambda e: e <> ''))) AS director
  FROM titles
)
SELECT director, kind, count(*) AS titles FROM c GROUP BY director, kind
