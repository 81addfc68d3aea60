-- The four-week windows once every experiment has arrived.
WITH placed AS (
    SELECT DISTINCT
        experiment_id,
        experiment_type,
        status,
        date_trunc('week', created_gae)::TIMESTAMP - to_weeks(unnest([0, 1, 2, 3])) AS window_start
    FROM cust_gae_experiment
    WHERE created_gae IS NOT NULL AND status <> 'Not started'
)
SELECT
    window_start,
    window_start + INTERVAL 28 DAYS AS window_end,
    experiment_type,
    count(*) AS experiments,
    count(*) FILTER (status = 'Running') AS running_experiments
FROM placed
GROUP BY window_start, experiment_type
