-- Billing changes by the whole days that they took to arrive.
SELECT
    date_sub('day', changed_at, received_at) AS days_late,
    count(DISTINCT change_id) AS changes,
    count(*) - changes AS redeliveries,
    sum(changes) OVER (ORDER BY days_late) / sum(changes) OVER () AS share_arrived
FROM dim_customer_change
GROUP BY days_late
