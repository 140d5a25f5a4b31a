-- Every version of each match's record and the time span in which it was valid.
WITH changes AS (
  SELECT DISTINCT * FROM match_updates WHERE op IN ('upsert', 'delete')
  QUALIFY dense_rank() OVER (PARTITION BY match_id, updated_at ORDER BY update_id DESC) = 1
),
versions AS (
  SELECT match_id, NULL::TIMESTAMP AS valid_from, 'upsert' AS op,
         season, city, team1, team2, toss_winner, toss_decision, winner, mom, is_final
  FROM matches
  UNION ALL
  SELECT match_id, updated_at, op, season, city, team1, team2, toss_winner, toss_decision, winner, mom, is_final
  FROM changes
)
SELECT match_id, valid_from, valid_to, season, city, team1, team2, toss_winner, toss_decision, winner, mom, is_final
FROM (SELECT *, lead(valid_from) OVER (PARTITION BY match_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM versions)
WHERE op = 'upsert'
