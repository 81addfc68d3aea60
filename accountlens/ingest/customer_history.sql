-- Each customer's runs of changes with one plan and state.
WITH effective AS (
    FROM dim_customer_change
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1
), turns AS (
    FROM effective
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY changed_at)
    QUALIFY is_deleted
        OR lag(is_deleted, 1, true) OVER timeline
        OR lag(current_subscription_id) OVER timeline IS DISTINCT FROM current_subscription_id
        OR lag(current_subscription_state_id) OVER timeline IS DISTINCT FROM current_subscription_state_id
), periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at) AS valid_to FROM turns
)
SELECT
    customer_id,
    row_number() OVER (PARTITION BY customer_id ORDER BY changed_at) AS version,
    current_subscription_id,
    current_subscription_state_id,
    changed_at AS valid_from,
    valid_to,
    valid_to IS NULL AS is_current
FROM periods
WHERE NOT is_deleted
