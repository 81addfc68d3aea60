-- All active and churned accounts, numbered by status, name and id.
-- uses: billed_accounts
SELECT
    row_number() OVER (ORDER BY churned, account_name NULLS LAST, account_id) AS position,
    account_id,
    if(churned, 'churn', 'active') AS status,
    account_name,
    round(monthly_recurring_revenue)::DECIMAL(18, 0) AS mrr
FROM billed_accounts
