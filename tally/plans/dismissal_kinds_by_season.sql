-- Dismissals per season and kind, with their share of the season's dismissals.
WITH c AS (
  SELECT m.season, d.wicket_kind, count(*) AS dismissals
  FROM deliveries d JOIN matches m ON d.match_id = m.match_id
  WHERE d.player_out <> 'NA'
  GROUP BY m.season, d.wicket_kind
), t AS (
  SELECT *, sum(dismissals) OVER (PARTITION BY season) AS total FROM c
), r AS (
  SELECT *, (10000 * dismissals) // total AS q, (10000 * dismissals) % total AS m FROM t
)
SELECT season, wicket_kind, dismissals,
       CAST(q + CASE WHEN 2 * m > total OR (2 * m = total AND q % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 100
         AS share_pct
FROM r
