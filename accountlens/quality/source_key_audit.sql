-- Keys that occur in more than one row.
WITH keyed(table_name, key_value, version) AS (
    SELECT 'cust_sf_account', account_id, to_json(cust_sf_account) FROM cust_sf_account
    UNION ALL
    SELECT 'cust_sf_subscription', subscription_id, to_json(cust_sf_subscription) FROM cust_sf_subscription
    UNION ALL
    SELECT 'dim_customer', customer_id, to_json(dim_customer) FROM dim_customer
    UNION ALL
    SELECT 'cust_gae_account', account_id::TEXT, to_json(cust_gae_account) FROM cust_gae_account
    UNION ALL
    SELECT 'cust_gae_experiment', experiment_id::TEXT, to_json(cust_gae_experiment) FROM cust_gae_experiment
)
SELECT
    table_name,
    key_value,
    count(*) AS row_count,
    count(DISTINCT version) AS version_count,
    version_count > 1 AS conflicting
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY table_name, key_value
HAVING row_count > 1
