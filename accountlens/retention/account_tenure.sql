-- Every account's start, last loss and tenure.
-- uses: numbered_accounts, account_dates, losses
WITH last_losses AS (
    FROM losses
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY lost_at DESC NULLS FIRST, lost_reason NULLS LAST) = 1
), dated AS (
    SELECT
        account_id,
        start_date,
        if(lost, lost_at, TIMESTAMP '2025-06-30 12:00:00') AS end_date,
        lost IS TRUE AS lost,
        lost_reason
    FROM numbered_accounts
    LEFT JOIN account_dates USING (account_id)
    LEFT JOIN last_losses USING (account_id)
)
SELECT
    *,
    12 * year(age(end_date, start_date)) + month(age(end_date, start_date)) AS age,
    date_sub('day', start_date, end_date) AS days
FROM dated
