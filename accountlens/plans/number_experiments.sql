-- Each account number's started experiments, once each.
-- uses: listings
SELECT DISTINCT number, project_id, experiment_id, status, activation_mode, experiment_type, created_gae AS created
FROM listings
JOIN cust_gae_experiment ON account_id = project_id
WHERE status <> 'Not started'
