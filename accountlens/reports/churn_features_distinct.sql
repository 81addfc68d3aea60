-- Usage of each cohort row with every project and experiment counted once, aged against the row's own end date.
-- uses: emea_cohort, account_usage, number_experiments
WITH aged AS (
    SELECT account_id, emea_cohort.status, histogram(ceil(date_sub('day', created, end_date) / 31)::BIGINT) AS ages
    FROM emea_cohort
    LEFT JOIN number_experiments ON number = account_number
    GROUP BY ALL
)
SELECT
    emea_cohort.*,
    (12 * year(age(end_date, start_date)) + month(age(end_date, start_date)))::DOUBLE AS age,
    projects AS number_of_web_projects,
    experiments AS number_of_experiments,
    coalesce(round_even(experiments / nullif(age, 0), 0), 0)::BIGINT::DOUBLE AS average_number_of_experiments_per_month,
    running AS number_of_active_experiments,
    conditional AS conditionally_activated_experiments,
    manual AS manually_activated_experiments,
    multivariate AS multivariate_experiments,
    multipage AS multipage_experiments,
    coalesce(ages[1], 0)::BIGINT AS number_of_active_experiments_1,
    coalesce(ages[2], 0)::BIGINT AS number_of_active_experiments_2,
    coalesce(ages[3], 0)::BIGINT AS number_of_active_experiments_3,
    coalesce(ages[4], 0)::BIGINT AS number_of_active_experiments_4,
    coalesce(ages[5], 0)::BIGINT AS number_of_active_experiments_5,
    coalesce(ages[6], 0)::BIGINT AS number_of_active_experiments_6
FROM emea_cohort
JOIN aged USING (account_id, status)
JOIN account_usage USING (account_id)
