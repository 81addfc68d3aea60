-- How widely each vertical uses each feature.
-- uses: numbered_accounts, account_usage
SELECT
    industry_name AS vertical,
    feature,
    count(*) AS accounts,
    count(*) FILTER (uses > 0) AS adopters,
    adopters / accounts AS adoption_rate,
    avg(uses / experiments) AS mean_share
FROM (UNPIVOT account_usage ON multivariate, multipage, conditional, manual INTO NAME feature VALUE uses)
JOIN numbered_accounts USING (account_id)
LEFT JOIN dim_industry USING (industry_id)
WHERE experiments > 0
GROUP BY vertical, feature
