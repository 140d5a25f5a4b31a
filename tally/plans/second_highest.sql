-- The largest v strictly below the maximum.
SELECT value FROM (
  SELECT max(v) AS value FROM number_lists WHERE v < (SELECT max(v) FROM number_lists)
) WHERE value IS NOT NULL
