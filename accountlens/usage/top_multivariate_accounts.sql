-- The ten heaviest users of multivariate tests in each vertical.
-- uses: numbered_accounts, account_usage
SELECT
    industry_name AS vertical,
    (row_number() OVER (PARTITION BY industry_name ORDER BY multivariate DESC, account_id))::INTEGER AS place,
    account_id,
    account_name,
    user_name,
    multivariate AS multivariate_experiments,
    experiments
FROM account_usage
JOIN numbered_accounts USING (account_id)
LEFT JOIN dim_industry USING (industry_id)
LEFT JOIN cust_sf_user ON user_id = owner_id
WHERE multivariate > 0
QUALIFY place <= 10
