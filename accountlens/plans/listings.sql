-- Each pair of an account number and a web project listed under it.
SELECT DISTINCT admin_account_id AS number, account_id AS project_id
FROM cust_gae_account
WHERE project_platforms = 'web' AND admin_account_id IS NOT NULL
