-- Every line of the nightly files with its verdict and, if that is 'ok', its typed fields.
WITH split AS (
    SELECT line_id, [nullif(part, '\N') FOR part IN string_split(raw_line, chr(9))] AS field
    FROM cust_gae_experiment_delta
), judged AS (
    SELECT line_id, field, CASE
        WHEN len(field) IS DISTINCT FROM 10 THEN 'bad_shape'
        WHEN regexp_full_match(field[1] || ' ' || field[2], '[0-9]{1,18} [0-9]{1,18}') IS NOT TRUE THEN 'bad_id'
        WHEN NOT regexp_full_match(field[7], '-?[0-9]+([.][0-9]+)?') THEN 'bad_number'
        WHEN NOT regexp_matches(field[10], '^[0-9]{4}-') OR field[10] < '0001' THEN 'bad_time'
        WHEN strftime(try_cast(field[10] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f') IS DISTINCT FROM field[10]
            THEN 'bad_time'
        ELSE 'ok'
    END AS verdict
    FROM split
), kept AS (
    SELECT line_id, verdict, if(verdict = 'ok', field, NULL) AS field FROM judged
)
SELECT
    line_id,
    verdict,
    field[1]::BIGINT AS experiment_id,
    field[2]::BIGINT AS account_id,
    field[3] AS condition_id,
    field[4] AS audiences,
    field[5] AS activation_mode,
    field[6] AS editor_compatibility_mode,
    field[7]::DOUBLE AS percentage_included,
    field[8] AS status,
    field[9] AS experiment_type,
    field[10]::TIMESTAMP AS created_gae
FROM kept
