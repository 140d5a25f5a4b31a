-- Per venue, decided matches and the share the toss winner won.
WITH c AS (
  SELECT venue, count(*) AS decided, count(*) FILTER (WHERE toss_winner = winner) AS toss_winner_won
  FROM matches WHERE winner IS NOT NULL GROUP BY venue
), r AS (
  SELECT *, (10000 * toss_winner_won) // decided AS q, (10000 * toss_winner_won) % decided AS m FROM c
)
SELECT venue, decided, toss_winner_won,
       CAST(q + CASE WHEN 2 * m > decided OR (2 * m = decided AND q % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 100
         AS toss_win_pct
FROM r
