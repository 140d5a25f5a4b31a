-- Mean runs of each batter over the match and the four before it.
WITH runs AS (
  SELECT match_id, batter, SUM(batter_runs)::BIGINT AS runs
  FROM (SELECT DISTINCT * FROM deliveries)
  GROUP BY match_id, batter
)
SELECT match_id, batter, match_date, runs,
       AVG(runs) OVER (PARTITION BY batter ORDER BY match_date, match_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS form
FROM runs JOIN matches USING (match_id)
