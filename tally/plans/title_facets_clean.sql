-- As title_facets with trimmed parts; a missing list contributes one NULL part.
SELECT t.show_id, t.kind, t.title, t.release_year, t.rating, t.duration,
       a.actor, b.made_by, c.made_in, g.genre,
       string_split(ltrim(t.date_added, ' '), ' ')[1] AS month
FROM titles t,
     unnest(coalesce(list_transform(string_split(t.cast_list, ','), lambda e: trim(e, ' ')), [NULL])) AS a(actor),
     unnest(coalesce(list_transform(string_split(t.director, ','), lambda e: trim(e, ' ')), [NULL])) AS b(made_by),
     unnest(coalesce(list_transform(string_split(t.country, ','), lambda e: trim(e, ' ')), [NULL])) AS c(made_in),
     unnest(coalesce(list_transform(string_split(t.listed_in, ','), lambda e: trim(e, ' ')), [NULL])) AS g(genre)
