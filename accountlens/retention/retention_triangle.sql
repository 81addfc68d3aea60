-- The share of each month's starters that is left after every later month.
-- uses: lifetimes
WITH observed AS (
    SELECT
        date_trunc('month', start_date)::DATE AS start_month,
        date_trunc('month', end_date) AS end_month,
        unnest(range(date_diff('month', start_date, DATE '2025-06-01') + 1))::INTEGER AS months_since
    FROM lifetimes
)
SELECT
    start_month,
    months_since,
    count(*) AS accounts,
    count(*) FILTER (end_month IS NULL OR end_month > start_month + to_months(months_since)) AS retained,
    retained / accounts AS retention
FROM observed
GROUP BY start_month, months_since
