-- Per job, percent of its rows with a housing loan, highest first.
WITH c AS (
  SELECT job, count(*) FILTER (WHERE housing = 'yes') AS hits, count(*) AS n
  FROM account_holders GROUP BY job
), r AS (
  SELECT *, (10000 * hits) // n AS q, (10000 * hits) % n AS m FROM c
  WHERE hits > 0 AND job IS NOT NULL
)
SELECT job, CAST(q + CASE WHEN 2 * m > n OR (2 * m = n AND q % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 100
         AS housing_pct
FROM r
ORDER BY housing_pct DESC
