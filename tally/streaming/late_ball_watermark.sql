-- Balls in fifteen-minute windows of the time they were bowled, without those that arrived over 30 minutes after the window's end.
WITH w AS (
  SELECT date_trunc('hour', ball_ts)
           + INTERVAL 15 MINUTE * CAST(floor(extract(minute FROM ball_ts) / 15) AS INTEGER) AS window_start,
         batting_team, total_runs, ingest_ts
  FROM scorer_feed WHERE ball_ts IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, batting_team,
       count(*) AS balls, CAST(coalesce(sum(total_runs), 0) AS BIGINT) AS runs
FROM w WHERE ingest_ts <= window_start + INTERVAL 45 MINUTE
GROUP BY window_start, batting_team
