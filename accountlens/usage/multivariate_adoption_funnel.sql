-- From the first plain test to a multivariate one and to the next.
-- uses: number_experiments
WITH multivariate AS (
    SELECT number, created FROM number_experiments WHERE experiment_type = 'multivariate'
), entries AS (
    SELECT number, min(created) AS entered_at
    FROM number_experiments
    WHERE experiment_type = 'ab' AND created IS NOT NULL
    GROUP BY number
), tries AS (
    SELECT *, (SELECT min(created) FROM multivariate WHERE number = entries.number AND created > entered_at) AS tried_at
    FROM entries
), funnel AS (
    SELECT *, EXISTS (
        FROM multivariate WHERE number = tries.number AND created > tried_at AND created <= tried_at + INTERVAL 93 DAYS
    ) AS repeats
    FROM tries
)
SELECT
    date_trunc('quarter', entered_at)::DATE AS quarter,
    count(*) AS entered,
    count(tried_at) AS tried,
    count(*) FILTER (repeats) AS repeated,
    median(date_sub('day', entered_at, tried_at))::DOUBLE AS median_days_to_try
FROM funnel
GROUP BY quarter
