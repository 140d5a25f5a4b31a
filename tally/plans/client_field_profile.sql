-- Value counts of six client attributes, stacked with the attribute name.
SELECT CAST(job AS VARCHAR) AS value, count(*) AS count, 'job' AS label FROM account_holders GROUP BY 1
UNION ALL SELECT marital, count(*), 'marital' FROM account_holders GROUP BY 1
UNION ALL SELECT education, count(*), 'education' FROM account_holders GROUP BY 1
UNION ALL SELECT housing, count(*), 'housing' FROM account_holders GROUP BY 1
UNION ALL SELECT loan, count(*), 'loan' FROM account_holders GROUP BY 1
UNION ALL SELECT poutcome, count(*), 'poutcome' FROM account_holders GROUP BY 1
