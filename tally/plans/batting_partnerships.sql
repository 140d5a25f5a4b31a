-- Runs and legal balls per match innings and unordered pair of batters at the crease.
SELECT match_id, inning, batting_team,
       least(batter, non_striker) AS batter_a, greatest(batter, non_striker) AS batter_b,
       CAST(sum(total_runs) AS BIGINT) AS runs,
       count(*) FILTER (WHERE extras_kind IS NULL OR extras_kind NOT IN ('wides', 'noballs')) AS legal_balls
FROM deliveries
GROUP BY ALL
