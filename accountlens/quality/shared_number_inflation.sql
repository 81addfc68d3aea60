-- True and inflated counts for each number that several accounts hold.
-- uses: numbered_accounts
WITH shared AS (
    SELECT number, count(*) AS holders
    FROM numbered_accounts
    WHERE number IS NOT NULL
    GROUP BY number
    HAVING holders > 1
), web_rows AS (
    SELECT admin_account_id, account_id FROM cust_gae_account WHERE project_platforms = 'web'
), hits AS (
    SELECT admin_account_id, experiment_id
    FROM web_rows JOIN cust_gae_experiment USING (account_id)
    WHERE status <> 'Not started'
)
SELECT
    number AS account_number,
    holders AS accounts,
    (SELECT count(DISTINCT account_id) FROM web_rows WHERE admin_account_id = number) AS web_projects,
    (SELECT count(DISTINCT experiment_id) FROM hits WHERE admin_account_id = number) AS experiments,
    holders * (SELECT count(*) FROM web_rows WHERE admin_account_id = number) AS inflated_projects,
    holders * holders * (SELECT count(*) FROM hits WHERE admin_account_id = number) AS inflated_experiments
FROM shared
