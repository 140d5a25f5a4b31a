WITH balls AS (
    SELECT DISTINCT * FROM deliveries
), players AS (
    SELECT match_id, inning, batting_team, batter AS player FROM balls
    UNION SELECT match_id, inning, batting_team, non_striker FROM balls
    UNION SELECT match_id, inning, batting_team, player_out FROM balls WHERE player_out <> 'NA'
), faced AS (
    SELECT match_id, inning, batting_team, batter AS player,
           sum(batter_runs) AS runs,
           count(*) FILTER (extras_kind IS DISTINCT FROM 'wides') AS balls,
           count(*) FILTER (batter_runs = 4) AS fours,
           count(*) FILTER (batter_runs = 6) AS sixes
    FROM balls GROUP BY ALL
), dismissed AS (
    SELECT match_id, inning, batting_team, player_out AS player,
           list_sort(list(concat_ws(' | ', wicket_kind, fielder, bowler))) AS how_out
    FROM balls WHERE player_out <> 'NA' GROUP BY ALL
)
SELECT match_id, inning, batting_team, player,
       coalesce(runs, 0)::BIGINT AS runs, coalesce(balls, 0) AS balls,
       coalesce(fours, 0) AS fours, coalesce(sixes, 0) AS sixes,
       coalesce(how_out, []) AS how_out
FROM players
LEFT JOIN faced USING (match_id, inning, batting_team, player)
LEFT JOIN dismissed USING (match_id, inning, batting_team, player)
