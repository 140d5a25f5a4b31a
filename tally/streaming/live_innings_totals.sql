-- Runs, wickets and legal balls per match innings over the distinct feed rows.
SELECT match_id, inning,
       CAST(coalesce(sum(total_runs), 0) AS BIGINT) AS runs,
       count(*) FILTER (WHERE player_out <> 'NA') AS wickets,
       count(*) FILTER (WHERE extras_kind IS NULL OR extras_kind NOT IN ('wides', 'noballs')) AS legal_balls
FROM (SELECT DISTINCT * FROM deliveries)
GROUP BY match_id, inning
