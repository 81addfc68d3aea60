-- Customers per plan and state once every change has arrived.
-- uses: customer_upsert
SELECT current_subscription_id, current_subscription_state_id, count(DISTINCT customer_id) AS customers
FROM customer_upsert
GROUP BY ALL
