-- Accounts that pay or have churned, on any plan. One that still pays for anything has not churned.
-- uses: numbered_accounts, billing_rows
SELECT
    accounts.*,
    NOT EXISTS (FROM billing_rows WHERE account_id = accounts.account_id AND state IN (1, 4)) AS churned
FROM numbered_accounts AS accounts
WHERE EXISTS (FROM billing_rows WHERE account_id = accounts.account_id AND state IN (1, 2, 4))
