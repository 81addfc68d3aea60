-- The latest version of every experiment.
-- uses: experiment_delta_load
WITH winners AS (
    SELECT lines.* EXCLUDE (line_id, verdict), exported_at
    FROM experiment_delta_load AS lines
    JOIN cust_gae_experiment_delta USING (line_id)
    WHERE verdict = 'ok'
    QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY exported_at DESC, line_id DESC) = 1
)
SELECT
    * EXCLUDE (exported_at),
    if(experiment_id IN (SELECT experiment_id FROM cust_gae_experiment), 'updated', 'inserted') AS outcome,
    exported_at
FROM winners
UNION ALL
SELECT DISTINCT *, 'kept', NULL FROM cust_gae_experiment ANTI JOIN winners USING (experiment_id)
