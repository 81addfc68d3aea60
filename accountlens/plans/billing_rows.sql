-- The billing rows that each account reaches through its subscriptions.
SELECT
    subscriptions.account_id,
    customers.current_subscription_id AS plan,
    customers.current_subscription_state_id AS state
FROM cust_sf_subscription AS subscriptions
JOIN dim_customer AS customers ON customers.customer_id = subscriptions.account_code
