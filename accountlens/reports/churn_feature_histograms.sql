-- Active and churned accounts at each value of the top-coded features.
-- uses: churn_report
WITH features AS (
    SELECT status, COLUMNS('^number_of_web_projects$|^average_|_[1-6]$')::BIGINT
    FROM (SELECT DISTINCT * FROM churn_report)
)
SELECT
    feature,
    feature_value,
    count(*) FILTER (status = 'active') AS active_accounts,
    count(*) FILTER (status = 'churn') AS churned_accounts,
    churned_accounts / count(*) AS churn_rate
FROM (UNPIVOT features ON COLUMNS(* EXCLUDE (status)) INTO NAME feature VALUE feature_value)
GROUP BY feature, feature_value
