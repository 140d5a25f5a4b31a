-- Batters holding each season's three highest distinct run totals.
WITH runs AS (
  SELECT m.season, d.batter, CAST(sum(d.batter_runs) AS BIGINT) AS runs
  FROM deliveries d JOIN matches m ON d.match_id = m.match_id
  GROUP BY m.season, d.batter
), ranked AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY season ORDER BY runs DESC NULLS LAST) AS INTEGER) AS rank
  FROM runs
)
SELECT season, batter, runs, rank FROM ranked WHERE rank <= 3
