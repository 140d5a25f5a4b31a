-- Per season, the player of the match with the most joined delivery rows.
WITH c AS (
  SELECT m.season, m.mom, count(*) AS count
  FROM deliveries d JOIN matches m ON d.match_id = m.match_id
  GROUP BY m.season, m.mom
)
SELECT season, mom, count, CAST(1 AS INTEGER) AS rank FROM c
WHERE count = (SELECT max(count) FROM c c2 WHERE c2.season IS NOT DISTINCT FROM c.season)
