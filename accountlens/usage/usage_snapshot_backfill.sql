-- Experiments by age on the first day of twelve months.
-- uses: number_experiments
WITH seen AS (
    SELECT number, created, unnest(generate_series(DATE '2024-07-01', DATE '2025-06-01', INTERVAL 1 MONTH)) AS snapshot
    FROM number_experiments
), aged AS (
    SELECT number, snapshot, date_sub('day', created, snapshot) AS age FROM seen WHERE created < snapshot
)
SELECT
    snapshot::DATE AS snapshot_date,
    number AS account_number,
    count(*) AS experiments,
    count(*) FILTER (age BETWEEN 1 AND 31) AS bucket_1,
    count(*) FILTER (age BETWEEN 32 AND 62) AS bucket_2,
    count(*) FILTER (age BETWEEN 63 AND 93) AS bucket_3,
    count(*) FILTER (age BETWEEN 94 AND 124) AS bucket_4,
    count(*) FILTER (age BETWEEN 125 AND 155) AS bucket_5,
    count(*) FILTER (age BETWEEN 156 AND 186) AS bucket_6
FROM aged
GROUP BY snapshot, number
