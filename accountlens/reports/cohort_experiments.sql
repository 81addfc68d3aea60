-- Started experiment rows, once for each of the cohort's project rows and each cohort row that holds its number.
-- uses: emea_cohort, cohort_projects
SELECT
    experiments.*,
    epoch_us(end_date) - epoch_us(created_gae) AS age_micros,
    (age_micros // 86400000000) / 31 AS age_in_months,
    admin_account_id
FROM cust_gae_experiment AS experiments
JOIN cohort_projects USING (account_id)
JOIN emea_cohort ON account_number = admin_account_id
WHERE experiments.status <> 'Not started'
