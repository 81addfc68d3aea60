-- The revenue of accounts after their first multivariate test, against the growth of those that have not run one yet.
-- uses: monthly_revenue, numbered_accounts, number_experiments
WITH adoption AS (
    SELECT number, date_trunc('month', min(created))::DATE AS adopted
    FROM number_experiments WHERE experiment_type = 'multivariate' GROUP BY number
), followed AS (
    SELECT account_id, adopted, mrr AS base, month + INTERVAL 1 MONTH AS start, unnest(range(13))::INT AS months_since
    FROM monthly_revenue JOIN numbered_accounts USING (account_id) LEFT JOIN adoption USING (number)
    WHERE mrr > 0
), observed AS (
    SELECT followed.*, coalesce(mrr, 0) AS later, adopted = start AS is_adopter,
        adopted IS NULL OR adopted > start + to_months(months_since) AS is_control
    FROM followed
    LEFT JOIN monthly_revenue
        ON monthly_revenue.account_id = followed.account_id AND month = start + to_months(months_since)
    WHERE start + to_months(months_since) <= DATE '2025-06-01'
), comparisons AS (
    SELECT months_since, count(*) FILTER (is_adopter) AS adopters, sum(base) FILTER (is_adopter) AS base_mrr,
        sum(later) FILTER (is_adopter) AS actual_mrr,
        sum(later) FILTER (is_control) / sum(base) FILTER (is_control) AS growth
    FROM observed
    GROUP BY start, months_since
    HAVING bool_or(is_adopter) AND bool_or(is_control)
)
SELECT
    months_since,
    sum(adopters)::BIGINT AS adopters,
    sum(base_mrr)::DECIMAL(28, 2) AS base_mrr,
    sum(actual_mrr)::DECIMAL(28, 2) AS actual_mrr,
    sum(base_mrr * growth) AS expected_mrr,
    sum(actual_mrr) / nullif(sum(base_mrr * growth), 0) AS lift
FROM comparisons
GROUP BY months_since
