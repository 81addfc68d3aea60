-- Accounts on which CRM and billing disagree, one row per finding.
-- uses: numbered_accounts, billing_rows
WITH facts AS (
    SELECT
        account_id,
        owner_id,
        monthly_recurring_revenue AS mrr,
        recurly_subscriber IS NOT DISTINCT FROM 'Y' AS flagged,
        EXISTS (FROM billing_rows WHERE account_id = accounts.account_id AND state IN (1, 4)) AS paying,
        EXISTS (FROM billing_rows WHERE account_id = accounts.account_id AND state = 2) AS churned,
        EXISTS (
            FROM cust_sf_subscription ANTI JOIN dim_customer ON customer_id = account_code
            WHERE account_id = accounts.account_id AND account_code IS NOT NULL
        ) AS unknown_code
    FROM numbered_accounts AS accounts
)
SELECT account_id, 'unknown_code' AS finding, owner_id, mrr FROM facts WHERE unknown_code
UNION ALL
SELECT account_id, 'flag_without_billing', owner_id, mrr FROM facts WHERE flagged AND NOT paying
UNION ALL
SELECT account_id, 'billing_without_flag', owner_id, mrr FROM facts WHERE paying AND NOT flagged
UNION ALL
SELECT account_id, 'active_and_churned', owner_id, mrr FROM facts WHERE paying AND churned
UNION ALL
SELECT account_id, 'paying_without_revenue', owner_id, mrr FROM facts WHERE paying AND coalesce(mrr, 0) <= 0
