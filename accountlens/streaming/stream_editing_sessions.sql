-- The sessions once every experiment has arrived.
WITH marked AS (
    SELECT
        *,
        (created_gae <= lag(created_gae) OVER timeline + INTERVAL 30 MINUTES) IS NOT TRUE AS opens
    FROM (SELECT DISTINCT experiment_id, account_id, experiment_type, created_gae FROM cust_gae_experiment)
    WHERE created_gae IS NOT NULL
    WINDOW timeline AS (PARTITION BY account_id ORDER BY created_gae, experiment_id)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY account_id ORDER BY created_gae, experiment_id) AS session
    FROM marked
)
SELECT
    account_id,
    min(created_gae) AS session_start,
    max(created_gae) AS session_end,
    count(*) AS experiments,
    count(*) FILTER (experiment_type = 'multivariate') AS multivariate_experiments
FROM numbered
GROUP BY account_id, session
