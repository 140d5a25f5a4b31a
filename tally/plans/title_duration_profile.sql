-- Per kind and duration unit: titles, shortest, longest and mean (two places, half to even).
WITH p AS (
  SELECT kind,
         CASE WHEN regexp_full_match(duration, '[0-9]{1,9} min') THEN 'minutes'
              WHEN regexp_full_match(duration, '[0-9]{1,9} Seasons?') THEN 'seasons' END AS unit,
         duration
  FROM titles
), v AS (
  SELECT kind, unit,
         CASE WHEN unit IS NOT NULL THEN CAST(split_part(duration, ' ', 1) AS BIGINT) END AS value
  FROM p
), c AS (
  SELECT kind, unit, count(*) AS titles, min(value) AS min_value, max(value) AS max_value,
         CAST(sum(value) AS BIGINT) AS total, count(value) AS parsed
  FROM v GROUP BY kind, unit
), r AS (
  SELECT *, (100 * total) // NULLIF(parsed, 0) AS q, (100 * total) % NULLIF(parsed, 0) AS m FROM c
)
SELECT kind, unit, titles, min_value, max_value,
       CAST(q + CASE WHEN 2 * m > parsed OR (2 * m = parsed AND q % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 100
         AS mean_value
FROM r
