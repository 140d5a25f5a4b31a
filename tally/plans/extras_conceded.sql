-- Per season, bowling side and kind of extra: deliveries and extra runs.
SELECT m.season, d.bowling_team, d.extras_kind, count(*) AS deliveries,
       CAST(sum(d.extra_runs) AS BIGINT) AS extra_runs
FROM deliveries d JOIN matches m ON d.match_id = m.match_id
WHERE d.extras_kind IS NOT NULL
GROUP BY ALL
