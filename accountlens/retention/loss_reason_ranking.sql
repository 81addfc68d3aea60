-- The reasons for losing accounts, ranked within each quarter.
-- uses: losses
WITH stated AS (
    SELECT DISTINCT
        date_trunc('quarter', lost_at)::DATE AS quarter,
        coalesce(
            nullif(translate(trim(lost_reason, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''),
            'unknown'
        ) AS reason,
        account_id
    FROM losses
    WHERE lost_at IS NOT NULL
), quarters AS (
    SELECT quarter, count(DISTINCT account_id) AS lost_accounts FROM stated GROUP BY quarter
)
SELECT
    quarter,
    reason,
    count(*) AS accounts,
    count(*) / lost_accounts AS share,
    (rank() OVER (PARTITION BY quarter ORDER BY count(*) DESC))::INTEGER AS reason_rank
FROM stated
JOIN quarters USING (quarter)
GROUP BY quarter, reason, lost_accounts
