-- Per batter and bowler: runs, balls that are not wides, and dismissals credited to the bowler.
SELECT batter, bowler, CAST(sum(batter_runs) AS BIGINT) AS runs,
       count(*) FILTER (WHERE extras_kind IS NULL OR extras_kind <> 'wides') AS balls,
       count(*) FILTER (WHERE player_out = batter AND wicket_kind IN
         ('bowled', 'caught', 'caught and bowled', 'lbw', 'stumped', 'hit wicket')) AS dismissals
FROM deliveries
GROUP BY batter, bowler
