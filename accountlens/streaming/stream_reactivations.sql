-- Each cancellation with its first return, once every change has arrived.
WITH changes AS (
    SELECT DISTINCT change_id, customer_id, changed_at, current_subscription_state_id AS state
    FROM dim_customer_change
    WHERE NOT is_deleted
)
SELECT
    cancellation.change_id,
    cancellation.customer_id,
    cancellation.changed_at AS cancelled_at,
    first(comeback.change_id ORDER BY comeback.changed_at, comeback.change_id) AS return_change_id,
    min(comeback.changed_at) AS returned_at
FROM changes AS cancellation
LEFT JOIN changes AS comeback
    ON comeback.customer_id = cancellation.customer_id
    AND comeback.state IN (1, 4)
    AND comeback.changed_at > cancellation.changed_at
    AND comeback.changed_at <= cancellation.changed_at + INTERVAL 31 DAYS
WHERE cancellation.state = 2
GROUP BY ALL
