-- The commonest value of v, ties to the lowest value with NULL last.
SELECT v AS value, count(*) AS count FROM number_lists GROUP BY v
ORDER BY count DESC, value ASC NULLS LAST LIMIT 1
