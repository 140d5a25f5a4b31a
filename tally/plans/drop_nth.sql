-- Every row except the sixth of each list.
SELECT grp, pos, v FROM (
  SELECT *, row_number() OVER (PARTITION BY grp ORDER BY pos) AS rn FROM number_lists
) WHERE rn <> 6
