-- One row per title and combination of untrimmed actor, director, country and genre.
SELECT t.show_id, t.kind, t.title, t.release_year, t.rating, t.duration,
       a.actor, b.made_by, c.made_in, g.genre,
       string_split(t.date_added, ' ')[1] AS month
FROM titles t,
     unnest(string_split(t.cast_list, ',')) AS a(actor),
     unnest(string_split(t.director, ',')) AS b(made_by),
     unnest(string_split(t.country, ',')) AS c(made_in),
     unnest(string_split(t.listed_in, ',')) AS g(genre)
