-- Rows read back from the ORC export equal the joined deliveries with losers.
SELECT d.*, m.* EXCLUDE (match_id, team1, team2),
       CASE WHEN m.team1 <> m.winner THEN m.team1 ELSE m.team2 END AS loser
FROM deliveries d JOIN matches m ON d.match_id = m.match_id
