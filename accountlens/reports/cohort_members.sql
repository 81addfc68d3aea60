-- Every account once for each status that it qualifies for, worldwide, with a flag for the territory.
-- uses: numbered_accounts, cohort_rule_flags, account_dates
WITH statuses AS (
    SELECT account_id, 'active' AS status FROM cohort_rule_flags WHERE billed_active OR flagged_subscriber
    UNION ALL
    SELECT account_id, 'churn' FROM cohort_rule_flags WHERE billed_churned
)
SELECT
    account_id,
    account_name,
    user_name,
    status,
    number AS account_number,
    start_date,
    if(status = 'active', TIMESTAMP '2025-06-30 12:00:00', end_date) AS end_date,
    industry_name AS vertical,
    round(monthly_recurring_revenue)::DECIMAL(18, 0) AS mrr,
    emea_team OR emea_owner AS in_territory
FROM statuses
JOIN cohort_rule_flags USING (account_id)
JOIN numbered_accounts USING (account_id)
LEFT JOIN account_dates USING (account_id)
LEFT JOIN dim_industry USING (industry_id)
LEFT JOIN cust_sf_user ON user_id = owner_id
WHERE plan_code_ok AND type_ok
