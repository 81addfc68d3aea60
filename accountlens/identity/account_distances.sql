-- The fewest links from each account to every account that it can reach, itself included.
-- uses: numbered_accounts, account_links
WITH RECURSIVE paths(origin_id, account_id, hops) USING KEY (origin_id, account_id) AS (
    SELECT account_id, account_id, 0 FROM numbered_accounts
    UNION ALL
    SELECT DISTINCT origin_id, linked_id, hops + 1
    FROM paths
    JOIN account_links USING (account_id)
    WHERE NOT EXISTS (
        FROM recurring.paths AS known WHERE known.origin_id = paths.origin_id AND known.account_id = linked_id
    )
)
FROM paths
