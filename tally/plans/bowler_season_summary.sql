-- Legal balls, runs charged, bowler-credited wickets and runs per six legal balls per season and bowler.
WITH md AS (
  SELECT d.*, m.season FROM deliveries d JOIN matches m ON d.match_id = m.match_id
), c AS (
  SELECT season, bowler,
         count(*) FILTER (WHERE extras_kind IS NULL OR extras_kind NOT IN ('wides', 'noballs')) AS legal_balls,
         CAST(sum(batter_runs) + sum(CASE WHEN extras_kind IN ('wides', 'noballs') THEN extra_runs ELSE 0 END)
              AS BIGINT) AS runs_conceded,
         count(*) FILTER (WHERE player_out <> 'NA' AND wicket_kind IN
           ('bowled', 'caught', 'caught and bowled', 'lbw', 'stumped', 'hit wicket')) AS wickets
  FROM md GROUP BY season, bowler
), r AS (
  SELECT *, (600 * runs_conceded) // NULLIF(legal_balls, 0) AS q,
            (600 * runs_conceded) % NULLIF(legal_balls, 0) AS m
  FROM c
)
SELECT season, bowler, legal_balls, runs_conceded, wickets,
       CAST(q + CASE WHEN 2 * m > legal_balls OR (2 * m = legal_balls AND q % 2 = 1) THEN 1 ELSE 0 END
            AS DOUBLE) / 100 AS economy
FROM r
