-- Per city, matches won by the side batting second according to the toss.
SELECT m.city, count(*) AS win_count FROM matches m
WHERE ((m.toss_decision = 'field' AND m.toss_winner = m.winner)
    OR (m.toss_decision = 'bat' AND m.toss_winner <> m.winner))
  AND EXISTS (SELECT 1 FROM deliveries d WHERE d.match_id = m.match_id)
GROUP BY m.city
ORDER BY win_count DESC
