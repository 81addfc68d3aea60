-- Each pair of a web project row and a started experiment row weighs the square of its number's holders.
-- uses: active_cohort, listings
WITH holders AS (
    SELECT account_number, count(*) * count(*) AS weight FROM active_cohort GROUP BY account_number
), hits AS (
    SELECT account_number, account_id AS project_id, activation_mode, experiment_type, weight
    FROM cust_gae_account
    JOIN holders ON account_number = admin_account_id
    JOIN cust_gae_experiment USING (account_id)
    WHERE project_platforms = 'web' AND status <> 'Not started'
), on_projects AS (
    SELECT number AS account_number, sum(weight) AS experiments
    FROM listings
    JOIN hits USING (project_id)
    GROUP BY number
), under_number AS (
    SELECT
        account_number,
        sum(weight) FILTER (activation_mode = 'conditional') AS conditional,
        sum(weight) FILTER (activation_mode = 'manual') AS manual,
        sum(weight) FILTER (experiment_type = 'multivariate') AS multivariate,
        sum(weight) FILTER (experiment_type = 'multipage') AS multipage
    FROM hits
    GROUP BY account_number
)
SELECT
    active_cohort.* EXCLUDE (mrr),
    coalesce(experiments, 0)::BIGINT AS number_of_experiments,
    coalesce(conditional, 0)::BIGINT AS conditionally_activated_experiments,
    coalesce(manual, 0)::BIGINT AS manually_activated_experiments,
    coalesce(multivariate, 0)::BIGINT AS multivariate_experiments,
    coalesce(multipage, 0)::BIGINT AS multipage_experiments
FROM active_cohort
LEFT JOIN on_projects USING (account_number)
LEFT JOIN under_number USING (account_number)
