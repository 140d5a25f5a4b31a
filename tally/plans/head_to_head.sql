-- Per unordered pair of teams: matches, wins of each side, and matches won by neither.
WITH p AS (
  SELECT least(team1, team2) AS team_a, greatest(team1, team2) AS team_b, winner FROM matches
)
SELECT team_a, team_b, count(*) AS matches,
       count(*) FILTER (WHERE winner = team_a) AS team_a_wins,
       count(*) FILTER (WHERE winner = team_b) AS team_b_wins,
       count(*) - count(*) FILTER (WHERE winner = team_a) - count(*) FILTER (WHERE winner = team_b) AS undecided
FROM p GROUP BY team_a, team_b
