-- Rows per distinct value of v.
SELECT v AS value, count(*) AS count FROM number_lists GROUP BY v
