-- Per city and bowler in 2015: distinct over numbers, runs and runs per over,
-- repeated once per (city, bowler, over number) group.
WITH g AS (
  SELECT m.city, d.bowler, d.over_no, sum(d.total_runs) AS runs
  FROM deliveries d JOIN matches m ON d.match_id = m.match_id
  WHERE m.season = 2015
  GROUP BY m.city, d.bowler, d.over_no
), w AS (
  SELECT city, bowler,
         count(over_no) OVER (PARTITION BY city, bowler) AS overs_bowled,
         CAST(sum(runs) OVER (PARTITION BY city, bowler) AS BIGINT) AS runs_conceded
  FROM g
), r AS (
  SELECT *, (100 * runs_conceded) // NULLIF(overs_bowled, 0) AS q,
         (100 * runs_conceded) % NULLIF(overs_bowled, 0) AS m
  FROM w
)
SELECT city, bowler, overs_bowled, runs_conceded,
       CAST(q + CASE WHEN 2 * m > overs_bowled OR (2 * m = overs_bowled AND q % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 100
         AS economy_rate
FROM r
