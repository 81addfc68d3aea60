-- Accounts and evenly split revenue per success manager.
-- uses: billed_accounts, success_managers
WITH shares AS (
    SELECT
        user_id,
        owner_id,
        churned,
        greatest(monthly_recurring_revenue, 0)::DOUBLE / count(*) OVER (PARTITION BY account_id) AS share
    FROM billed_accounts
    JOIN success_managers USING (account_id)
)
SELECT
    user_id,
    user_name,
    count(*) FILTER (NOT churned) AS active_accounts,
    count(*) FILTER (churned) AS churned_accounts,
    count(*) FILTER (owner_id = user_id) AS owned_accounts,
    sum(if(churned, 0, share)) AS active_mrr,
    sum(if(churned, share, 0)) AS churned_mrr
FROM shares
LEFT JOIN cust_sf_user USING (user_id)
GROUP BY user_id, user_name
