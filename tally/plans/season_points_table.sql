-- Per league, season and team: results, points (2 a win, 1 a tie or no result) and net run rate.
WITH tm AS (
  SELECT DISTINCT m.match_id, m.league, m.season, m.result, m.winner, t.team
  FROM matches m, (SELECT match_id, team1 AS team FROM matches UNION ALL
                   SELECT match_id, team2 FROM matches) t
  WHERE m.match_id = t.match_id
), standings AS (
  SELECT league, season, team, count(*) AS played,
         count(*) FILTER (WHERE winner = team) AS won,
         count(*) FILTER (WHERE winner <> team) AS lost,
         count(*) FILTER (WHERE result = 'tie') AS tied,
         count(*) FILTER (WHERE result = 'no result') AS no_result
  FROM tm GROUP BY league, season, team
), inn AS (
  SELECT match_id, batting_team, bowling_team, inning,
         sum(coalesce(total_runs, 0)) AS runs,
         count(*) FILTER (WHERE extras_kind IS NULL OR extras_kind NOT IN ('wides', 'noballs')) AS balls,
         count(*) FILTER (WHERE player_out <> 'NA') AS wickets
  FROM deliveries GROUP BY ALL
), charged AS (
  SELECT m.league, m.season, i.batting_team, i.bowling_team, i.runs,
         CASE WHEN i.wickets >= 10 THEN greatest(i.balls, 120) ELSE i.balls END AS balls
  FROM inn i JOIN matches m ON i.match_id = m.match_id
  WHERE m.result <> 'no result'
), sides AS (
  SELECT league, season, batting_team AS team, runs AS rf, balls AS bf, 0 AS ra, 0 AS bb FROM charged
  UNION ALL
  SELECT league, season, bowling_team, 0, 0, runs, balls FROM charged
), totals AS (
  SELECT league, season, team, CAST(sum(rf) AS BIGINT) AS rf, CAST(sum(bf) AS BIGINT) AS bf,
         CAST(sum(ra) AS BIGINT) AS ra, CAST(sum(bb) AS BIGINT) AS bb
  FROM sides GROUP BY ALL
), r AS (
  SELECT league, season, team, bf * bb AS d,
         abs(6000 * (rf * bb - ra * bf)) AS a, sign(6 * (rf * bb - ra * bf)) AS sg
  FROM totals
), rate AS (
  SELECT league, season, team,
         CASE WHEN d <> 0 THEN sg * CAST(a // d + CASE WHEN 2 * (a % d) > d
                OR (2 * (a % d) = d AND (a // d) % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 1000 END
           AS net_run_rate
  FROM r
)
SELECT s.league, s.season, s.team, s.played, s.won, s.lost, s.tied, s.no_result,
       2 * s.won + s.tied + s.no_result AS points, rate.net_run_rate
FROM standings s LEFT JOIN rate USING (league, season, team)
