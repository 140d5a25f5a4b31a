WITH sides AS (
    SELECT match_id, match_date, team1 AS team, team2 AS opponent FROM matches
    UNION SELECT match_id, match_date, team2, team1 FROM matches
), earlier AS (
    SELECT s.match_id, s.team, s.opponent, s.match_date - e.match_date AS days,
           e.winner IS NOT DISTINCT FROM s.team AS won,
           s.opponent IN (e.team1, e.team2) AS met,
           row_number() OVER (PARTITION BY s.match_id, s.team ORDER BY e.match_date DESC, e.match_id DESC) AS ago
    FROM sides s JOIN matches e ON s.team IN (e.team1, e.team2) AND e.match_date < s.match_date
), facts AS (
    SELECT match_id, team, count(*) FILTER (won AND ago <= 5) AS recent_wins, min(days)::INT AS rest_days,
           count(*) FILTER (won AND met) AS meetings_won
    FROM earlier GROUP BY ALL
)
SELECT m.match_id, m.match_date, m.team1, m.team2,
       coalesce(a.recent_wins, 0) AS team1_recent_wins, coalesce(b.recent_wins, 0) AS team2_recent_wins,
       a.rest_days AS team1_rest_days, b.rest_days AS team2_rest_days,
       coalesce(a.meetings_won, 0) AS team1_meetings_won, coalesce(b.meetings_won, 0) AS team2_meetings_won
FROM matches m
LEFT JOIN facts a ON a.match_id = m.match_id AND a.team = m.team1
LEFT JOIN facts b ON b.match_id = m.match_id AND b.team = m.team2
