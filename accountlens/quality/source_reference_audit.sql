-- Child rows without a parent, for each link that the reports join on.
-- uses: numbered_accounts
WITH links(link, child_table, child_column) AS (
    VALUES
        (1, 'cust_sf_account', 'owner_id'),
        (2, 'cust_sf_account', 'industry_id'),
        (3, 'cust_sf_account_team_member', 'user_id'),
        (4, 'cust_sf_account_team_member', 'account_id'),
        (5, 'cust_sf_subscription', 'account_id'),
        (6, 'cust_sf_subscription', 'account_code'),
        (7, 'cust_sf_opportunity', 'account_id'),
        (8, 'dim_customer', 'current_subscription_id'),
        (9, 'cust_gae_account', 'admin_account_id'),
        (10, 'cust_gae_experiment', 'account_id')
), children(link, key, has_parent) AS (
    SELECT 1, owner_id, owner_id IN (SELECT user_id FROM cust_sf_user) FROM cust_sf_account
    UNION ALL
    SELECT 2, industry_id, industry_id IN (SELECT industry_id FROM dim_industry) FROM cust_sf_account
    UNION ALL
    SELECT 3, user_id, user_id IN (SELECT user_id FROM cust_sf_user) FROM cust_sf_account_team_member
    UNION ALL
    SELECT 4, account_id, account_id IN (SELECT account_id FROM cust_sf_account) FROM cust_sf_account_team_member
    UNION ALL
    SELECT 5, account_id, account_id IN (SELECT account_id FROM cust_sf_account) FROM cust_sf_subscription
    UNION ALL
    SELECT 6, account_code, account_code IN (SELECT customer_id FROM dim_customer) FROM cust_sf_subscription
    UNION ALL
    SELECT 7, account_id, account_id IN (SELECT account_id FROM cust_sf_account) FROM cust_sf_opportunity
    UNION ALL
    SELECT 8, plan::TEXT, plan IN (SELECT subscription_id FROM dim_subscription_plan)
    FROM (SELECT current_subscription_id AS plan FROM dim_customer)
    UNION ALL
    SELECT 9, admin_account_id, admin_account_id IN (SELECT number FROM numbered_accounts) FROM cust_gae_account
    UNION ALL
    SELECT 10, account_id::TEXT, account_id IN (SELECT account_id FROM cust_gae_account) FROM cust_gae_experiment
)
SELECT
    child_table,
    child_column,
    count(children.link) AS row_count,
    row_count - count(key) AS null_rows,
    count(key) FILTER (has_parent IS NOT TRUE) AS orphan_rows,
    count(DISTINCT key) FILTER (has_parent IS NOT TRUE) AS orphan_keys
FROM links
LEFT JOIN children ON children.link = links.link
GROUP BY child_table, child_column
