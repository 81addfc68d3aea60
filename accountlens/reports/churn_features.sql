-- The churn report's features, counted off the fully multiplied project and experiment rows.
-- uses: emea_cohort, cohort_projects, cohort_experiments
WITH projects AS (
    SELECT
        admin_account_id AS account_number,
        count(*) AS listed,
        count(*) FILTER (project_status = 'Active') AS active,
        max(snippet_revision) AS revision,
        max(js_file_size) AS size,
        sum(usage_cumulative)::BIGINT AS visitors
    FROM cohort_projects
    GROUP BY ALL
), on_projects AS (
    SELECT held.admin_account_id AS account_number, count(*) AS experiments
    FROM (SELECT DISTINCT admin_account_id, account_id FROM cohort_projects) AS held
    JOIN cohort_experiments USING (account_id)
    GROUP BY ALL
), under_number AS (
    SELECT
        admin_account_id AS account_number,
        histogram(status) AS statuses,
        histogram(activation_mode) AS modes,
        histogram(experiment_type) AS types,
        histogram(ceil(age_in_months)::BIGINT) AS ages
    FROM cohort_experiments
    GROUP BY ALL
), aged AS (
    SELECT *, (12 * year(age(end_date, start_date)) + month(age(end_date, start_date)))::DOUBLE AS age
    FROM emea_cohort
)
SELECT
    aged.*,
    coalesce(listed, 0) AS number_of_web_projects,
    coalesce(active, 0) AS number_of_active_web_projects,
    revision AS max_snippet_revisions,
    size AS max_js_size,
    visitors AS usage_cumulative,
    coalesce(experiments, 0) AS number_of_experiments,
    coalesce(round_even(experiments / nullif(age, 0), 0), 0)::BIGINT::DOUBLE AS average_number_of_experiments_per_month,
    coalesce(statuses['Running'], 0)::BIGINT AS number_of_active_experiments,
    coalesce(modes['conditional'], 0)::BIGINT AS conditionally_activated_experiments,
    coalesce(modes['manual'], 0)::BIGINT AS manually_activated_experiments,
    coalesce(types['multivariate'], 0)::BIGINT AS multivariate_experiments,
    coalesce(types['multipage'], 0)::BIGINT AS multipage_experiments,
    coalesce(ages[1], 0)::BIGINT AS number_of_active_experiments_1,
    coalesce(ages[2], 0)::BIGINT AS number_of_active_experiments_2,
    coalesce(ages[3], 0)::BIGINT AS number_of_active_experiments_3,
    coalesce(ages[4], 0)::BIGINT AS number_of_active_experiments_4,
    coalesce(ages[5], 0)::BIGINT AS number_of_active_experiments_5,
    coalesce(ages[6], 0)::BIGINT AS number_of_active_experiments_6
FROM aged
LEFT JOIN projects USING (account_number)
LEFT JOIN on_projects USING (account_number)
LEFT JOIN under_number USING (account_number)
LEFT JOIN dim_customer ON customer_id = account_number
