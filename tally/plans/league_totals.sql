-- Matches, batters, runs and wickets for each subset of league, season and city.
SELECT concat_ws(',', CASE WHEN GROUPING(m.league) = 0 THEN 'league' END,
                      CASE WHEN GROUPING(m.season) = 0 THEN 'season' END,
                      CASE WHEN GROUPING(m.city) = 0 THEN 'city' END) AS level,
       m.league, m.season, m.city,
       count(DISTINCT d.match_id) AS matches, count(DISTINCT d.batter) AS batters,
       CAST(sum(d.batter_runs + d.extra_runs) AS BIGINT) AS runs,
       count(*) FILTER (WHERE d.player_out <> 'NA') AS wickets
FROM (SELECT DISTINCT * FROM deliveries) d JOIN matches m ON d.match_id = m.match_id
GROUP BY CUBE (m.league, m.season, m.city)
