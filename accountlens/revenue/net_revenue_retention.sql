-- Each month's recurring revenue and what is left of it a year later, per starting cohort and for all together.
-- uses: monthly_revenue
WITH pairs AS (
    SELECT min(base.month) OVER (PARTITION BY base.account_id) AS cohort, base.month AS base_month,
        base.mrr AS opening, coalesce(later.mrr, 0) AS closing
    FROM monthly_revenue AS base
    LEFT JOIN monthly_revenue AS later
        ON later.account_id = base.account_id AND later.month = base.month + INTERVAL 12 MONTH
    WHERE base.mrr > 0
)
SELECT
    cohort,
    base_month,
    count(*) AS accounts,
    count(*) FILTER (closing = 0) AS churned_accounts,
    sum(opening)::DECIMAL(28, 2) AS opening_mrr,
    sum(greatest(closing - opening, 0))::DECIMAL(28, 2) AS expansion_mrr,
    sum(if(closing > 0, greatest(opening - closing, 0), 0))::DECIMAL(28, 2) AS contraction_mrr,
    sum(if(closing = 0, opening, 0))::DECIMAL(28, 2) AS churned_mrr,
    sum(closing)::DECIMAL(28, 2) AS closing_mrr,
    sum(closing) / sum(opening) AS net_retention,
    sum(least(opening, closing)) / sum(opening) AS gross_retention
FROM pairs
WHERE base_month <= DATE '2024-06-01'
GROUP BY GROUPING SETS ((cohort, base_month), (base_month))
