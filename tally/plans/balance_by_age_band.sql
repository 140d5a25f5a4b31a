-- Per ten-year age band: clients, known balances, exact mean balance (two places, half to even), negatives.
WITH c AS (
  SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS age_band, count(*) AS clients,
         count(balance) AS with_balance, CAST(sum(balance) AS BIGINT) AS total,
         count(*) FILTER (WHERE balance < 0) AS in_debt
  FROM account_holders GROUP BY 1
), r AS (
  SELECT *, abs(100 * total) AS a, with_balance AS b, sign(total) AS sg FROM c
)
SELECT age_band, clients, with_balance,
       CASE WHEN b <> 0 THEN sg * CAST(a // b + CASE WHEN 2 * (a % b) > b
              OR (2 * (a % b) = b AND (a // b) % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 100 END AS mean_balance,
       in_debt
FROM r
