-- The counters once every experiment has arrived.
-- uses: number_experiments
SELECT
    number AS account_number,
    count(*) AS number_of_experiments,
    count(*) FILTER (activation_mode = 'conditional') AS conditionally_activated_experiments,
    count(*) FILTER (activation_mode = 'manual') AS manually_activated_experiments,
    count(*) FILTER (experiment_type = 'multivariate') AS multivariate_experiments,
    count(*) FILTER (experiment_type = 'multipage') AS multipage_experiments
FROM number_experiments
GROUP BY number
