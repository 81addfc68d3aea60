-- Accounts and revenue gained and lost in every month.
-- uses: lifetimes, numbered_accounts
WITH spans AS (
    SELECT
        date_trunc('month', start_date) AS started,
        date_trunc('month', end_date) AS ended,
        monthly_recurring_revenue AS revenue
    FROM lifetimes
    JOIN numbered_accounts USING (account_id)
), calendar AS (
    SELECT unnest(generate_series(min(started), max(coalesce(ended, started)), INTERVAL 1 MONTH))::DATE AS month
    FROM spans
)
SELECT
    month,
    (SELECT count(*) FROM spans WHERE started = month) AS new_accounts,
    (SELECT coalesce(sum(revenue), 0) FROM spans WHERE started = month)::DECIMAL(28, 2) AS new_mrr,
    (SELECT count(*) FROM spans WHERE ended = month) AS lost_accounts,
    (SELECT coalesce(sum(revenue), 0) FROM spans WHERE ended = month)::DECIMAL(28, 2) AS lost_mrr,
    (
        SELECT coalesce(sum(revenue), 0) FROM spans WHERE started <= month AND (ended IS NULL OR ended > month)
    )::DECIMAL(28, 2) AS closing_mrr
FROM calendar
