-- Per season and batter: fours, sixes, runs and percent of runs from boundaries (half to even).
WITH md AS (
  SELECT d.*, m.season FROM deliveries d JOIN matches m ON d.match_id = m.match_id
), c AS (
  SELECT season, batter, count(*) FILTER (WHERE batter_runs = 4) AS fours,
         count(*) FILTER (WHERE batter_runs = 6) AS sixes, CAST(sum(batter_runs) AS BIGINT) AS runs
  FROM md GROUP BY season, batter
), r AS (
  SELECT *, (10000 * (4 * fours + 6 * sixes)) // NULLIF(runs, 0) AS q,
            (10000 * (4 * fours + 6 * sixes)) % NULLIF(runs, 0) AS m
  FROM c
)
SELECT season, batter, fours, sixes, runs,
       CAST(q + CASE WHEN 2 * m > runs OR (2 * m = runs AND q % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 100
         AS boundary_pct
FROM r
