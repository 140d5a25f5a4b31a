-- Titles per trimmed producing country and kind.
WITH c AS (
  SELECT kind, unnest(list_distinct(list_filter(
           list_transform(string_split(country, ','), lambda e: trim(e, ' ')), lambda e: e <> ''))) AS country
  FROM titles
)
SELECT country, kind, count(*) AS titles FROM c GROUP BY country, kind
