-- Each subscription with each of its billing rows, and how far the chain to a covered plan gets.
SELECT DISTINCT subscriptions.*, current_subscription_id, current_subscription_state_id, CASE
    WHEN account_code IS NULL THEN 'no_code'
    WHEN customer_id IS NULL THEN 'unknown_code'
    WHEN (current_subscription_id IN (FROM dim_subscription_plan)) IS NOT TRUE THEN 'unknown_plan'
    WHEN current_subscription_id NOT IN (14, 5, 9, 7) THEN 'uncovered_plan'
    WHEN current_subscription_state_id IN (1, 4) THEN 'paying'
    WHEN current_subscription_state_id = 2 THEN 'churned'
    ELSE 'other_state'
END AS standing
FROM cust_sf_subscription AS subscriptions
LEFT JOIN dim_customer ON customer_id = account_code
