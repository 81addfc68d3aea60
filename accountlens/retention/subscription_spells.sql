-- Each account's spells as a customer: its wins and losses in order, keeping those that change its standing.
-- uses: wins, losses
WITH events AS (
    SELECT account_id, won_at AS moment, true AS won FROM wins WHERE won_at IS NOT NULL
    UNION
    SELECT account_id, lost_at, false FROM losses WHERE lost_at IS NOT NULL
), turns AS (
    FROM events QUALIFY won <> lag(won, 1, false) OVER (PARTITION BY account_id ORDER BY moment, won)
)
SELECT
    account_id,
    (count(*) FILTER (won) OVER timeline)::INTEGER AS spell,
    moment AS start_date,
    lead(moment) OVER timeline AS end_date,
    date_sub('day', lag(moment) OVER timeline, moment) AS days_away
FROM turns
WINDOW timeline AS (PARTITION BY account_id ORDER BY moment, won)
QUALIFY won
