-- Per season and bowler: legal balls, dot balls (no run off the bat, no extra) and their percent.
WITH md AS (
  SELECT d.*, m.season FROM deliveries d JOIN matches m ON d.match_id = m.match_id
), c AS (
  SELECT season, bowler,
         count(*) FILTER (WHERE extras_kind IS NULL OR extras_kind NOT IN ('wides', 'noballs')) AS legal_balls,
         count(*) FILTER (WHERE (extras_kind IS NULL OR extras_kind NOT IN ('wides', 'noballs'))
                          AND batter_runs = 0 AND extra_runs = 0) AS dot_balls
  FROM md GROUP BY season, bowler
), r AS (
  SELECT *, (10000 * dot_balls) // NULLIF(legal_balls, 0) AS q, (10000 * dot_balls) % NULLIF(legal_balls, 0) AS m
  FROM c
)
SELECT season, bowler, legal_balls, dot_balls,
       CAST(q + CASE WHEN 2 * m > legal_balls OR (2 * m = legal_balls AND q % 2 = 1) THEN 1 ELSE 0 END
            AS DOUBLE) / 100 AS dot_pct
FROM r
