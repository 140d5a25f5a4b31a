-- Balls and runs per batting team in fifteen-minute arrival windows aligned to the hour.
WITH w AS (
  SELECT date_trunc('hour', ingest_ts)
           + INTERVAL 15 MINUTE * CAST(floor(extract(minute FROM ingest_ts) / 15) AS INTEGER) AS window_start,
         batting_team, total_runs
  FROM deliveries
)
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, batting_team,
       count(*) AS balls, CAST(coalesce(sum(total_runs), 0) AS BIGINT) AS runs
FROM w GROUP BY window_start, batting_team
