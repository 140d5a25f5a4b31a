-- Batters' own runs after over 14 of season 2016, highest first.
SELECT d.batter, CAST(sum(d.batter_runs) AS BIGINT) AS runs
FROM deliveries d JOIN matches m ON d.match_id = m.match_id
WHERE m.season = 2016 AND d.over_no > 14
GROUP BY d.batter
ORDER BY runs DESC
