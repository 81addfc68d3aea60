-- Distinct active account numbers per day, over 1, 7 and 31 days.
-- uses: number_experiments
WITH covered AS (
    SELECT number, active_day, unnest(range(31))::INTEGER AS days_since
    FROM (SELECT DISTINCT number, created::DATE AS active_day FROM number_experiments WHERE created IS NOT NULL)
)
SELECT
    active_day + days_since AS day,
    count(DISTINCT number) FILTER (days_since < 1) AS active_1_day,
    count(DISTINCT number) FILTER (days_since < 7) AS active_7_days,
    count(DISTINCT number) AS active_31_days
FROM covered
GROUP BY day
