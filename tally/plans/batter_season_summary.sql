-- Runs, balls faced, dismissals and strike rate per season and batter.
WITH md AS (
  SELECT d.*, m.season FROM deliveries d JOIN matches m ON d.match_id = m.match_id
), faced AS (
  SELECT season, batter, CAST(sum(batter_runs) AS BIGINT) AS runs,
         CAST(count(*) FILTER (WHERE extras_kind IS NULL OR extras_kind <> 'wides') AS BIGINT) AS balls
  FROM md GROUP BY season, batter
), outs AS (
  SELECT season, player_out, count(*) AS outs FROM md
  WHERE player_out IS NOT NULL GROUP BY season, player_out
), r AS (
  SELECT f.season, f.batter, f.runs, f.balls, CAST(coalesce(o.outs, 0) AS BIGINT) AS outs,
         (10000 * f.runs) // NULLIF(f.balls, 0) AS q, (10000 * f.runs) % NULLIF(f.balls, 0) AS m
  FROM faced f LEFT JOIN outs o
    ON f.season IS NOT DISTINCT FROM o.season AND f.batter = o.player_out
)
SELECT season, batter, runs, balls, outs,
       CAST(q + CASE WHEN 2 * m > balls OR (2 * m = balls AND q % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 100
         AS strike_rate
FROM r
