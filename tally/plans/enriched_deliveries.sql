-- Each delivery with its match's columns, inner join on match_id.
SELECT d.*, m.* EXCLUDE (match_id)
FROM deliveries d JOIN matches m ON d.match_id = m.match_id
