-- Flag values one more than the previous value of their list.
SELECT grp, pos, v, v = lag(v) OVER (PARTITION BY grp ORDER BY pos) + 1 AS is_consecutive
FROM number_lists
