-- Churn by region, vertical and success-manager coverage, with all subtotals.
-- uses: billed_accounts, success_managers
WITH described AS (
    SELECT
        region,
        industry_name AS vertical,
        account_id IN (SELECT account_id FROM success_managers) AS has_csm,
        churned,
        monthly_recurring_revenue AS revenue
    FROM billed_accounts
    LEFT JOIN dim_industry USING (industry_id)
)
SELECT
    grouping(region, vertical, has_csm)::INTEGER AS level,
    region,
    vertical,
    has_csm,
    count(*) AS accounts,
    count(*) FILTER (churned) AS churned_accounts,
    churned_accounts / accounts AS churn_rate,
    coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS mrr,
    coalesce(sum(revenue) FILTER (churned), 0)::DECIMAL(28, 2) AS churned_mrr
FROM described
GROUP BY CUBE (region, vertical, has_csm)
HAVING accounts > 0
