-- Every team code followed by every distinct season.
SELECT t.team_code || CAST(s.season AS VARCHAR) AS label
FROM teams t CROSS JOIN (SELECT DISTINCT season FROM matches) s
