-- Each active account with the nearest churned one that it can reach.
-- uses: billed_accounts, account_distances
SELECT origin_id AS account_id, hops::INTEGER AS hops, paths.account_id AS nearest_churned_id
FROM account_distances AS paths
WHERE origin_id IN (SELECT account_id FROM billed_accounts WHERE NOT churned)
    AND paths.account_id IN (SELECT account_id FROM billed_accounts WHERE churned)
QUALIFY row_number() OVER (PARTITION BY origin_id ORDER BY hops, paths.account_id) = 1
