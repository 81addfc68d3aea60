-- Experiments per account number and month in which it created any.
-- uses: number_experiments
SELECT number, date_trunc('month', created)::DATE AS month, count(*) AS experiments
FROM number_experiments
WHERE created IS NOT NULL
GROUP BY ALL
