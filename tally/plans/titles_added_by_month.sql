-- Titles per kind, year and month added; unreadable or missing dates form the NULL group.
WITH d AS (
  SELECT kind, regexp_extract(date_added,
           '^ *(January|February|March|April|May|June|July|August|September|October|November|December) ([0-9]{1,2}), ([0-9]{4}) *$',
           ['month', 'day', 'year']) AS p
  FROM titles
)
SELECT kind,
       CASE WHEN coalesce(p.month, '') <> '' THEN CAST(p.year AS INTEGER) END AS year_added,
       CASE WHEN coalesce(p.month, '') <> '' THEN CAST(list_position(
         ['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August',
          'September', 'October', 'November', 'December'], p.month) AS INTEGER) END AS month_added,
       count(*) AS titles
FROM d GROUP BY ALL
