-- Names of the two best-paid staff older than 40.
SELECT name FROM staff WHERE age > 40 ORDER BY salary DESC NULLS LAST, emp_id LIMIT 2
