-- Per match innings and over: the over's runs and wickets and the innings totals through that over.
WITH o AS (
  SELECT match_id, inning, batting_team, over_no, CAST(sum(total_runs) AS BIGINT) AS over_runs,
         count(*) FILTER (WHERE player_out <> 'NA') AS over_wickets
  FROM deliveries GROUP BY ALL
)
SELECT match_id, inning, batting_team, over_no, over_runs, over_wickets,
       CASE WHEN over_no IS NOT NULL THEN CAST(sum(CASE WHEN over_no IS NOT NULL THEN over_runs END) OVER w AS BIGINT) END
         AS cum_runs,
       CASE WHEN over_no IS NOT NULL THEN CAST(sum(CASE WHEN over_no IS NOT NULL THEN over_wickets END) OVER w AS BIGINT) END
         AS cum_wickets
FROM o
WINDOW w AS (PARTITION BY match_id, inning, batting_team ORDER BY over_no NULLS FIRST
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
