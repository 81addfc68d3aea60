-- Rows, nulls, blanks and distinct values of every column. Each row is read as JSON and taken apart by column name.
WITH extracts(table_name, records) AS (
    SELECT 'cust_sf_account', list(to_json(record)) FROM cust_sf_account AS record
    UNION ALL
    SELECT 'cust_sf_user', list(to_json(record)) FROM cust_sf_user AS record
    UNION ALL
    SELECT 'cust_sf_account_team_member', list(to_json(record)) FROM cust_sf_account_team_member AS record
    UNION ALL
    SELECT 'cust_sf_subscription', list(to_json(record)) FROM cust_sf_subscription AS record
    UNION ALL
    SELECT 'dim_customer', list(to_json(record)) FROM dim_customer AS record
    UNION ALL
    SELECT 'dim_subscription_plan', list(to_json(record)) FROM dim_subscription_plan AS record
    UNION ALL
    SELECT 'dim_industry', list(to_json(record)) FROM dim_industry AS record
    UNION ALL
    SELECT 'cust_sf_opportunity', list(to_json(record)) FROM cust_sf_opportunity AS record
    UNION ALL
    SELECT 'cust_gae_account', list(to_json(record)) FROM cust_gae_account AS record
    UNION ALL
    SELECT 'cust_gae_experiment', list(to_json(record)) FROM cust_gae_experiment AS record
), cells AS (
    SELECT table_name, unnest(json_keys(record)) AS column_name, unnest(record ->> '$.*') AS value
    FROM (SELECT table_name, unnest(records) AS record FROM extracts)
)
SELECT
    table_name,
    column_name,
    count(cells.column_name) AS row_count,
    row_count - count(value) AS null_count,
    count(*) FILTER (regexp_full_match(value, ' *|null')) AS blank_count,
    count(DISTINCT if(data_type = 'DOUBLE' AND value = '-0.0', '0.0', value)) AS distinct_count
FROM information_schema.columns
SEMI JOIN extracts USING (table_name)
LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
