-- Total runs per season, first-listed team and batter in matches team1 won.
SELECT m.season, m.team1, d.batter, CAST(sum(d.total_runs) AS BIGINT) AS score
FROM deliveries d JOIN matches m ON d.match_id = m.match_id
WHERE m.team1 = m.winner
GROUP BY m.season, m.team1, d.batter
ORDER BY score DESC
