WITH arrivals AS (
    SELECT match_id, ingest_ts AS down_to,
           lag(ingest_ts) OVER (PARTITION BY match_id ORDER BY ingest_ts) AS down_from
    FROM scorer_feed
), outages AS (
    SELECT a.match_id, a.down_from, a.down_to, count(*) AS balls_held
    FROM arrivals a JOIN scorer_feed b
      ON b.match_id = a.match_id AND b.ball_ts > a.down_from AND b.ball_ts < a.down_to - INTERVAL 1 MINUTE
    WHERE a.down_to - a.down_from > INTERVAL 5 MINUTE
    GROUP BY ALL
), placed AS (
    SELECT o.*, m.venue FROM outages o LEFT JOIN matches m USING (match_id)
)
SELECT p.match_id, p.venue, p.down_from, p.down_to, p.balls_held,
       (SELECT count(DISTINCT q.venue) FROM placed q
        WHERE q.venue IS DISTINCT FROM p.venue AND q.down_from < p.down_to AND p.down_from < q.down_to) AS other_venues
FROM placed p
