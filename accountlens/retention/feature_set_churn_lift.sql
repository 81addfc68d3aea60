-- The churn rate among the users of each set of features, as a multiple of everyone's.
-- uses: billed_accounts, account_usage
WITH RECURSIVE used AS (
    SELECT account_id, feature
    FROM (UNPIVOT account_usage ON conditional, manual, multipage, multivariate INTO NAME feature VALUE uses)
    WHERE uses > 0
), sets AS (
    SELECT account_id, feature AS features, feature AS last_feature FROM used
    UNION ALL
    SELECT account_id, features || '+' || feature, feature
    FROM sets JOIN used USING (account_id)
    WHERE feature > last_feature
)
SELECT
    features,
    count(*) AS accounts,
    count(*) FILTER (churned) AS churned_accounts,
    churned_accounts / accounts / (SELECT nullif(avg(churned::INTEGER), 0) FROM billed_accounts) AS lift
FROM sets
JOIN billed_accounts USING (account_id)
GROUP BY features
