-- Welch's t-test on ln(1 + count) of each kind of usage.
-- uses: billed_accounts, account_usage
WITH counts AS (
    UNPIVOT (SELECT churned, account_usage.* FROM billed_accounts JOIN account_usage USING (account_id))
    ON projects, experiments, multivariate, multipage, conditional, manual INTO NAME feature VALUE uses
), moments AS (
    SELECT
        feature,
        avg(ln(1 + uses)) FILTER (NOT churned) AS active_mean,
        avg(ln(1 + uses)) FILTER (churned) AS churned_mean,
        stddev_samp(ln(1 + uses)) FILTER (NOT churned) AS active_sd,
        stddev_samp(ln(1 + uses)) FILTER (churned) AS churned_sd,
        count(*) FILTER (NOT churned) AS active_count,
        count(*) FILTER (churned) AS churned_count
    FROM counts
    GROUP BY feature
)
SELECT
    * EXCLUDE (active_count, churned_count),
    (churned_mean - active_mean)
        / nullif(sqrt(active_sd ** 2 / active_count + churned_sd ** 2 / churned_count), 0) AS t_value
FROM unnest(['projects', 'experiments', 'multivariate', 'multipage', 'conditional', 'manual']) AS kinds(feature)
LEFT JOIN moments USING (feature)
