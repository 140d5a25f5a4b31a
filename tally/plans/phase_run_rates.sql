-- Per season, batting side and phase (overs 1-6, 7-15, 16-20): runs, legal balls, runs per over.
WITH md AS (
  SELECT d.*, m.season FROM deliveries d JOIN matches m ON d.match_id = m.match_id
), c AS (
  SELECT season, batting_team,
         CASE WHEN over_no BETWEEN 1 AND 6 THEN 'powerplay'
              WHEN over_no BETWEEN 7 AND 15 THEN 'middle'
              WHEN over_no BETWEEN 16 AND 20 THEN 'death' END AS phase,
         CAST(sum(total_runs) AS BIGINT) AS runs,
         count(*) FILTER (WHERE extras_kind IS NULL OR extras_kind NOT IN ('wides', 'noballs')) AS legal_balls
  FROM md GROUP BY ALL
), r AS (
  SELECT *, (600 * runs) // NULLIF(legal_balls, 0) AS q, (600 * runs) % NULLIF(legal_balls, 0) AS m FROM c
)
SELECT season, batting_team, phase, runs, legal_balls,
       CAST(q + CASE WHEN 2 * m > legal_balls OR (2 * m = legal_balls AND q % 2 = 1) THEN 1 ELSE 0 END
            AS DOUBLE) / 100 AS run_rate
FROM r
