-- Per department, every person and score equal to its best score.
WITH s AS (SELECT department, name, unnest(scores) AS score FROM exam_scores),
b AS (SELECT department, max(score) AS best FROM s GROUP BY department)
SELECT s.department, s.name, s.score
FROM s JOIN b ON s.department IS NOT DISTINCT FROM b.department
WHERE s.score IS NOT DISTINCT FROM b.best
ORDER BY s.department
