-- Per team, the longest run of consecutive wins in date order and its last match.
WITH t AS (
  SELECT match_id, match_date, team1 AS team, winner FROM matches
  UNION ALL
  SELECT match_id, match_date, team2 AS team, winner FROM matches WHERE team2 IS DISTINCT FROM team1
), s AS (
  SELECT *, coalesce(winner = team, false) AS win,
         row_number() OVER (PARTITION BY team ORDER BY match_date, match_id) AS rn
  FROM t
), g AS (
  SELECT *, rn - row_number() OVER (PARTITION BY team, win ORDER BY match_date, match_id) AS grp FROM s
), runs AS (
  SELECT team, grp, count(*) AS len, max(rn) AS end_rn FROM g WHERE win GROUP BY team, grp
), best AS (
  SELECT team, len, end_rn, row_number() OVER (PARTITION BY team ORDER BY len DESC, end_rn) AS r FROM runs
), teams AS (SELECT DISTINCT team FROM t)
SELECT teams.team, CAST(coalesce(b.len, 0) AS INTEGER) AS longest_streak, e.match_id AS streak_end
FROM teams
LEFT JOIN best b ON b.team = teams.team AND b.r = 1
LEFT JOIN s e ON e.team = teams.team AND e.rn = b.end_rn
