-- Every ordered pair of accounts that share a code.
-- uses: numbered_accounts
WITH codes AS (
    SELECT account_id, unnest([account_number, recurly_account_code]) AS code FROM numbered_accounts
    UNION
    SELECT account_id, account_code FROM cust_sf_subscription SEMI JOIN numbered_accounts USING (account_id)
)
SELECT DISTINCT one.account_id, other.account_id AS linked_id
FROM codes AS one
JOIN codes AS other USING (code)
WHERE code <> '' AND one.account_id <> other.account_id
