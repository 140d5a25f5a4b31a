-- Per season, the winner of the final with the lowest match id among finals with deliveries.
WITH finals AS (
  SELECT DISTINCT m.match_id, m.season, m.winner
  FROM matches m JOIN deliveries d ON d.match_id = m.match_id
  WHERE m.is_final = 1
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY season ORDER BY match_id) AS rn FROM finals
)
SELECT winner, season FROM ranked WHERE rn = 1
