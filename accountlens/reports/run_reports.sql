-- What one run publishes, per report and status.
-- uses: churn_report, usage_report
SELECT
    report,
    status,
    TIMESTAMP '2025-06-30 12:00:00' AS report_time,
    count(*) AS row_count,
    count(DISTINCT account_id) AS accounts,
    sum(number_of_experiments)::BIGINT AS experiments
FROM (
    SELECT 'churn_report' AS report, status, account_id, number_of_experiments FROM churn_report
    UNION ALL
    SELECT 'usage_report', status, account_id, number_of_experiments FROM usage_report
)
GROUP BY report, status
