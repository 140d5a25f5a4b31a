-- Recorded winners against the runs of each match's distinct balls.
WITH balls AS (SELECT DISTINCT * FROM deliveries),
runs AS (
  SELECT match_id, batting_team, SUM(batter_runs + extra_runs) AS runs FROM balls GROUP BY match_id, batting_team
),
known AS (
  SELECT m.match_id, m.result, m.winner, m.team1, m.team2,
         COALESCE(a.runs, 0)::BIGINT AS team1_runs, COALESCE(b.runs, 0)::BIGINT AS team2_runs,
         m.match_id IN (SELECT match_id FROM balls) AS has_balls
  FROM matches m
  LEFT JOIN runs a ON a.match_id = m.match_id AND a.batting_team = m.team1
  LEFT JOIN runs b ON b.match_id = m.match_id AND b.batting_team = m.team2
)
SELECT match_id, team1_runs, team2_runs,
       CASE WHEN NOT has_balls THEN 'no deliveries'
            WHEN result = 'no result' THEN 'no result'
            WHEN winner = team1 AND team1_runs > team2_runs THEN 'agrees'
            WHEN winner = team2 AND team2_runs > team1_runs THEN 'agrees'
            WHEN winner IS NULL AND team1_runs = team2_runs THEN 'agrees'
            ELSE 'differs' END AS finding
FROM known
UNION ALL
SELECT DISTINCT match_id, NULL, NULL, 'no match' FROM balls WHERE match_id NOT IN (SELECT match_id FROM matches)
