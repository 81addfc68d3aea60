-- Each account's distinct projects and experiments, counted.
-- uses: numbered_accounts, listings, number_experiments
SELECT
    account_id,
    count(DISTINCT project_id) AS projects,
    count(experiment_id) AS experiments,
    count(*) FILTER (status = 'Running') AS running,
    count(*) FILTER (activation_mode = 'conditional') AS conditional,
    count(*) FILTER (activation_mode = 'manual') AS manual,
    count(*) FILTER (experiment_type = 'multivariate') AS multivariate,
    count(*) FILTER (experiment_type = 'multipage') AS multipage,
    min(created) AS first_created,
    max(created) AS last_created
FROM numbered_accounts
LEFT JOIN listings USING (number)
LEFT JOIN number_experiments USING (number, project_id)
GROUP BY account_id
