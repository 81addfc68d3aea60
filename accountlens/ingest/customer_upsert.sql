-- The customer dimension after the change feed.
WITH winners AS (
    FROM dim_customer_change
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT customer_id, current_subscription_id, current_subscription_state_id, change_id, changed_at
FROM winners
WHERE NOT is_deleted
UNION ALL
SELECT DISTINCT *, NULL, NULL FROM dim_customer ANTI JOIN winners USING (customer_id)
