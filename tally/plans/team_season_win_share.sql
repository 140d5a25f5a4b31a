-- Matches played and won, and percent won, per season and team.
WITH t AS (
  SELECT season, team1 AS team, winner FROM matches
  UNION ALL
  SELECT season, team2 AS team, winner FROM matches WHERE team2 IS DISTINCT FROM team1
), c AS (
  SELECT season, team, count(*) AS played, count(*) FILTER (WHERE winner = team) AS won
  FROM t GROUP BY season, team
), r AS (
  SELECT *, (10000 * won) // played AS q, (10000 * won) % played AS m FROM c
)
SELECT season, team, played, won,
       CAST(q + CASE WHEN 2 * m > played OR (2 * m = played AND q % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 100
         AS win_pct
FROM r
