-- Numbers with running experiments but no paying billing customer.
-- uses: numbered_accounts, billing_rows, number_experiments
WITH billed AS (
    SELECT customer_id AS number FROM dim_customer WHERE current_subscription_state_id IN (1, 4)
    UNION
    SELECT number FROM numbered_accounts JOIN billing_rows USING (account_id) WHERE state IN (1, 4)
)
SELECT
    number AS account_number,
    count(*) AS running_experiments,
    count(DISTINCT project_id) AS projects,
    max(created) AS last_created,
    EXISTS (FROM numbered_accounts AS accounts WHERE accounts.number = experiments.number) AS in_crm
FROM number_experiments AS experiments ANTI JOIN billed USING (number)
WHERE status = 'Running'
GROUP BY number
