-- A monthly series without gaps for each account number.
-- uses: monthly_counts
WITH calendar AS (
    SELECT number, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM monthly_counts
    GROUP BY number
), series AS (
    SELECT number AS account_number, month, coalesce(experiments, 0) AS experiments
    FROM calendar
    LEFT JOIN monthly_counts USING (number, month)
)
SELECT
    *,
    (sum(experiments) OVER (months ROWS 2 PRECEDING))::BIGINT AS trailing_3_months,
    (sum(experiments) OVER months)::BIGINT AS running_total,
    date_diff('month', max(month) FILTER (experiments > 0) OVER months, month)::INTEGER AS idle_months
FROM series
WINDOW months AS (PARTITION BY account_number ORDER BY month)
