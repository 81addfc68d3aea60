-- Paying accounts whose pace of new experiments has at least halved.
-- uses: billed_accounts, number_experiments
WITH aged AS (
    SELECT number, date_sub('day', created, TIMESTAMP '2025-06-30 12:00:00') AS age FROM number_experiments
), paces AS (
    SELECT
        account_id,
        owner_id,
        monthly_recurring_revenue AS mrr,
        count(*) FILTER (age BETWEEN 1 AND 62) AS recent_experiments,
        count(*) FILTER (age BETWEEN 63 AND 186) AS earlier_experiments
    FROM billed_accounts
    JOIN aged USING (number)
    WHERE NOT churned
    GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY owner_id ORDER BY mrr DESC NULLS LAST, account_id))::INTEGER AS priority
FROM paces
WHERE earlier_experiments >= 4 AND earlier_experiments >= 4 * recent_experiments
