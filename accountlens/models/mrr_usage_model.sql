-- A least-squares line of ln(mrr) on ln(1 + experiments) within each industry.
-- uses: numbered_accounts, account_usage
WITH paying AS (
    SELECT *, monthly_recurring_revenue AS mrr, ln(mrr) AS y, ln(1 + experiments) AS x
    FROM numbered_accounts
    JOIN account_usage USING (account_id)
    WHERE monthly_recurring_revenue > 0
), fitted AS (
    SELECT
        *,
        if(min(x) OVER industry < max(x) OVER industry, regr_slope(y, x) OVER industry, 0) AS slope,
        avg(y) OVER industry AS mean_y,
        avg(x) OVER industry AS mean_x
    FROM paying
    WINDOW industry AS (PARTITION BY industry_id)
)
SELECT
    account_id,
    industry_id,
    mrr,
    experiments,
    exp(mean_y + slope * (x - mean_x)) AS expected_mrr,
    mrr::DOUBLE / expected_mrr AS price_ratio
FROM fitted
