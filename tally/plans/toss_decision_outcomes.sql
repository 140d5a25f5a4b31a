-- Per toss decision, how often the toss winner won the match.
WITH c AS (
  SELECT toss_decision, count(*) AS matches,
         count(*) FILTER (WHERE toss_winner = winner) AS toss_winner_won
  FROM matches WHERE winner IS NOT NULL GROUP BY toss_decision
), r AS (
  SELECT *, (10000 * toss_winner_won) // matches AS q, (10000 * toss_winner_won) % matches AS m FROM c
)
SELECT toss_decision, matches, toss_winner_won,
       CAST(q + CASE WHEN 2 * m > matches OR (2 * m = matches AND q % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 100
         AS pct
FROM r
