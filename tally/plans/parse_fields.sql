-- First three single-space-separated fields of each status line.
WITH p AS (SELECT line_id, string_split(rtrim(line, ' '), ' ') AS parts FROM status_lines)
SELECT line_id, parts[1] AS col1, parts[2] AS col2, parts[3] AS col3 FROM p
