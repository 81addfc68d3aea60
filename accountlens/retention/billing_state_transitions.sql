-- Moves between billing states, from the customer extract on through the change feed, with the time spent in the state
-- that was left where that is known.
WITH names(current_subscription_state_id, name) AS (
    VALUES (1, 'active'), (2, 'churned'), (3, 'trial'), (4, 'overdue'), (5, 'paused')
), effective AS (
    SELECT customer_id, changed_at, if(is_deleted, 'deleted', coalesce(name, 'unknown')) AS state
    FROM dim_customer_change LEFT JOIN names USING (current_subscription_state_id)
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1
    UNION ALL
    SELECT customer_id, NULL,
        if(count(DISTINCT coalesce(name, 'unknown')) > 1, 'conflicting', coalesce(min(name), 'unknown'))
    FROM dim_customer LEFT JOIN names USING (current_subscription_state_id)
    GROUP BY customer_id
), turns AS (
    FROM effective
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
), moves AS (
    SELECT customer_id, state AS from_state, lead(state) OVER timeline AS to_state,
        date_sub('day', changed_at, lead(changed_at) OVER timeline) AS days
    FROM turns
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
)
SELECT from_state, to_state, count(*) AS moves, count(DISTINCT customer_id) AS customers, avg(days) AS mean_days_before
FROM moves
WHERE to_state IS NOT NULL
GROUP BY from_state, to_state
