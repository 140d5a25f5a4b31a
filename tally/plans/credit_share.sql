-- Percent of all client rows in default or holding a housing or personal loan, half up.
WITH c AS (
  SELECT count(*) FILTER (WHERE in_default = 'yes' OR housing = 'yes' OR loan = 'yes') AS hits,
         count(*) AS n
  FROM account_holders
), r AS (
  SELECT *, (10000 * hits) // NULLIF(n, 0) AS q, (10000 * hits) % NULLIF(n, 0) AS m FROM c
), p AS (
  SELECT CAST(q + CASE WHEN 2 * m >= n THEN 1 ELSE 0 END AS DOUBLE) / 100 AS pct FROM r
)
SELECT pct, CAST(pct AS VARCHAR) || '%' AS label FROM p
