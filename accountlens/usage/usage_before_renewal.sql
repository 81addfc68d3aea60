-- Usage before each won or lost renewal.
-- uses: numbered_accounts, number_experiments
WITH renewals AS (
    SELECT account_id, number, close_date, bool_or(stage_name = 'Closed Won') AS renewed
    FROM cust_sf_opportunity
    JOIN numbered_accounts USING (account_id)
    WHERE contains(opportunity_type, 'enewal')
        AND stage_name IN ('Closed Won', 'Closed Lost')
        AND close_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    account_id,
    close_date,
    renewed,
    count(*) FILTER (created >= close_date - INTERVAL 93 DAYS) AS recent_experiments,
    count(*) FILTER (created >= close_date - INTERVAL 186 DAYS) - recent_experiments AS earlier_experiments,
    max(created) AS last_created
FROM renewals
LEFT JOIN number_experiments AS experiments ON experiments.number = renewals.number AND created < close_date
GROUP BY account_id, close_date, renewed
