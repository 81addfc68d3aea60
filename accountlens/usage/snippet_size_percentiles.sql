-- Exact percentiles of script size per combination of script options.
SELECT
    include_jquery,
    include_geotargeting,
    count(*) AS snippets,
    quantile_cont(js_file_size::DOUBLE, 0.5) AS p50,
    quantile_cont(js_file_size::DOUBLE, 0.9) AS p90,
    quantile_cont(js_file_size::DOUBLE, 0.99) AS p99,
    max(js_file_size) AS max_js_size
FROM (
    SELECT DISTINCT account_id, include_jquery, include_geotargeting, js_file_size
    FROM cust_gae_account
    WHERE project_platforms = 'web' AND js_file_size IS NOT NULL
)
GROUP BY include_jquery, include_geotargeting
