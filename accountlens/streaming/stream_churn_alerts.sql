-- The alerts once every change has arrived.
-- uses: numbered_accounts
SELECT DISTINCT change_id, account_id, customer_id, changed_at, user_name, monthly_recurring_revenue AS mrr
FROM dim_customer_change
LEFT JOIN (cust_sf_subscription JOIN numbered_accounts USING (account_id)) ON account_code = customer_id
LEFT JOIN cust_sf_user ON user_id = owner_id
WHERE NOT is_deleted AND current_subscription_state_id = 2 AND current_subscription_id IN (14, 5, 9, 7)
