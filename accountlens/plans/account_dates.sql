-- When each account with a win or a loss started and ended. An undated loss leaves the end unknown.
-- uses: wins, losses
WITH starts AS (
    SELECT account_id, min(won_at) AS start_date FROM wins GROUP BY account_id
), ends AS (
    SELECT account_id, CASE WHEN count(lost_at) = count(*) THEN max(lost_at) END AS end_date, true AS lost
    FROM losses
    GROUP BY account_id
)
SELECT account_id, start_date, end_date, coalesce(lost, false) AS lost
FROM starts FULL JOIN ends USING (account_id)
