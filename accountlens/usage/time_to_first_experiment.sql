-- Each account's experiments before its first contract, and the first one from then on.
-- uses: numbered_accounts, account_dates, number_experiments
SELECT
    account_id,
    start_date,
    count(*) FILTER (created < start_date) AS trial_experiments,
    first(experiment_id ORDER BY created, experiment_id) FILTER (created >= start_date) AS first_experiment_id,
    min(created) FILTER (created >= start_date) AS first_created,
    date_sub('day', start_date, first_created) AS days_to_first
FROM numbered_accounts
JOIN account_dates USING (account_id)
LEFT JOIN number_experiments USING (number)
WHERE start_date IS NOT NULL
GROUP BY account_id, start_date
