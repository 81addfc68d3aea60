-- One verdict per account and cohort rule.
-- uses: numbered_accounts, billing_rows, success_managers
WITH covered AS (
    SELECT account_id, state
    FROM billing_rows
    JOIN dim_subscription_plan ON subscription_id = plan
    WHERE plan IN (14, 5, 9, 7)
), territory_staff AS (
    SELECT user_id FROM cust_sf_user WHERE user_role_id IN ('R0', 'R1', 'R2', 'R3')
)
SELECT
    account_id,
    EXISTS (FROM covered WHERE account_id = accounts.account_id AND state IN (1, 4)) AS billed_active,
    EXISTS (FROM covered WHERE account_id = accounts.account_id AND state = 2) AS billed_churned,
    recurly_subscriber IS NOT DISTINCT FROM 'Y' AND (
        SELECT coalesce(bool_or(subscription_id IS NULL), true)
        FROM cust_sf_subscription
        WHERE account_id = accounts.account_id
    ) AS flagged_subscriber,
    coalesce(regexp_matches(recurly_plan_code, '(?s)^null$|_d.+m|nterprise|latinum'), true) AS plan_code_ok,
    coalesce(NOT regexp_matches(customer_type, 'nternal|artner'), true) AS type_ok,
    EXISTS (
        FROM success_managers AS managers
        JOIN territory_staff AS staff ON staff.user_id IN (managers.user_id, accounts.owner_id)
        WHERE managers.account_id = accounts.account_id
    ) AS emea_team,
    EXISTS (FROM cust_sf_user WHERE user_id = owner_id AND user_id = 'U7' AND region = 'EMEA') AS emea_owner
FROM numbered_accounts AS accounts
