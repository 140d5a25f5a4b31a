-- Matches after 2014 whose toss winner chose to field and won, with deliveries.
SELECT m.* FROM matches m
WHERE m.season > 2014 AND m.toss_decision = 'field' AND m.toss_winner = m.winner
  AND EXISTS (SELECT 1 FROM deliveries d WHERE d.match_id = m.match_id)
