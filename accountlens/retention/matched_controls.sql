-- For each churned account, the active one of its region and industry that is nearest in revenue.
-- uses: billed_accounts
SELECT lost.account_id, lost.monthly_recurring_revenue AS mrr, control_id, control_mrr
FROM billed_accounts AS lost
LEFT JOIN LATERAL (
    SELECT account_id AS control_id, monthly_recurring_revenue AS control_mrr
    FROM billed_accounts
    WHERE NOT churned
        AND region IS NOT DISTINCT FROM lost.region
        AND industry_id IS NOT DISTINCT FROM lost.industry_id
        AND monthly_recurring_revenue - lost.monthly_recurring_revenue IS NOT NULL
    ORDER BY abs(monthly_recurring_revenue - lost.monthly_recurring_revenue), account_id
    LIMIT 1
) ON true
WHERE lost.churned
