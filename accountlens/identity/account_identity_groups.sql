-- Each account with the group of all that it can reach.
-- uses: numbered_accounts, account_distances
SELECT
    origin_id AS account_id,
    min(account_id) AS group_id,
    count(*) AS group_size,
    coalesce(sum(monthly_recurring_revenue), 0)::DECIMAL(28, 2) AS group_mrr
FROM account_distances
JOIN numbered_accounts USING (account_id)
GROUP BY origin_id
