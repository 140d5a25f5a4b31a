-- Titles whose release year reads as a number, with its integer part.
WITH s AS (
  SELECT show_id, regexp_replace(release_year, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS y FROM titles
)
SELECT show_id, TRY_CAST(regexp_extract(y, '^[+-]?[0-9]+') AS INTEGER) AS release_year
FROM s
WHERE regexp_matches(y, '^[+-]?[0-9]+(\.[0-9]+)?$')
  AND TRY_CAST(regexp_extract(y, '^[+-]?[0-9]+') AS INTEGER) IS NOT NULL
