-- Every month through June 2025 in which an account's recurring revenue differs from the month before.
-- uses: monthly_revenue
WITH months AS (
    SELECT account_id, month FROM monthly_revenue
    UNION
    SELECT account_id, (month + INTERVAL 1 MONTH)::DATE FROM monthly_revenue
), steps AS (
    SELECT months.*, coalesce(before.mrr, 0)::DECIMAL(18, 2) AS previous_mrr,
        coalesce(own.mrr, 0)::DECIMAL(18, 2) AS mrr,
        own.entry_id, min(own.month) FILTER (own.mrr > 0) OVER (PARTITION BY months.account_id) AS first_month
    FROM months
    LEFT JOIN monthly_revenue AS own ON own.account_id = months.account_id AND own.month = months.month
    LEFT JOIN monthly_revenue AS before
        ON before.account_id = months.account_id AND before.month + INTERVAL 1 MONTH = months.month
)
SELECT
    account_id,
    month,
    CASE
        WHEN month = first_month THEN 'new'
        WHEN previous_mrr = 0 THEN 'reactivation'
        WHEN mrr = 0 THEN 'churn'
        WHEN mrr > previous_mrr THEN 'expansion'
        ELSE 'contraction'
    END AS movement,
    previous_mrr,
    mrr,
    entry_id
FROM steps
WHERE mrr <> previous_mrr AND month <= DATE '2025-06-01'
