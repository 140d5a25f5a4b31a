-- Each distinct delivery row once.
SELECT DISTINCT * FROM deliveries
