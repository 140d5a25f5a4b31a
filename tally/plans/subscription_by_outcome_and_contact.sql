-- Per previous outcome and contact channel: clients, subscribers and percent subscribed.
WITH c AS (
  SELECT poutcome, contact, count(*) AS clients, count(*) FILTER (WHERE subscribed = 'yes') AS subscribed
  FROM account_holders GROUP BY poutcome, contact
), r AS (
  SELECT *, (10000 * subscribed) // clients AS q, (10000 * subscribed) % clients AS m FROM c
)
SELECT poutcome, contact, clients, subscribed,
       CAST(q + CASE WHEN 2 * m > clients OR (2 * m = clients AND q % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE) / 100
         AS pct
FROM r
