-- Web project rows, once for each cohort row that holds their number.
-- uses: emea_cohort
SELECT projects.*
FROM cust_gae_account AS projects
JOIN emea_cohort ON account_number = admin_account_id
WHERE project_platforms = 'web'
