WITH people AS (
    SELECT DISTINCT show_id, trim(unnest(string_split(concat_ws(',', cast_list, director), ',')), ' ') AS name FROM titles
), names AS (
    SELECT name, count(*) AS n, translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM people WHERE name <> '' GROUP BY name
), close AS (
    -- levenshtein counts bytes, of which one character has at most four
    SELECT a.name AS name, b.name AS variant, a.n AS name_titles, b.n AS variant_titles, a.folded AS x, b.folded AS y
    FROM names a JOIN names b
      ON (a.n > b.n OR (a.n = b.n AND a.name < b.name))
     AND abs(length(a.folded) - length(b.folded)) <= 1 AND levenshtein(a.folded, b.folded) <= 4
)
SELECT name, variant, name_titles, variant_titles
FROM close
WHERE x = y OR len(list_filter(range(0, greatest(length(x), length(y))), lambda i:
    x[1:i] = y[1:i] AND x[i + 1 + (length(x) >= length(y))::INT:] = y[i + 1 + (length(y) >= length(x))::INT:])) > 0
