-- Each account's next open renewal, with the rate at which past renewals with the same usage were won.
-- uses: numbered_accounts, number_experiments, usage_before_renewal
WITH coming AS (
    SELECT account_id, number, TIMESTAMP '2025-06-30 12:00:00' AS report_time, min(close_date) AS due_date
    FROM cust_sf_opportunity
    JOIN numbered_accounts USING (account_id)
    WHERE contains(opportunity_type, 'enewal')
        AND stage_name IN ('Prospecting', 'Proposal', 'Negotiation')
        AND close_date >= report_time
    GROUP BY account_id, number
), renewals AS (
    SELECT
        account_id,
        due_date,
        count(*) FILTER (created >= report_time - INTERVAL 93 DAYS) AS recent_experiments,
        count(*) FILTER (created >= report_time - INTERVAL 186 DAYS) - recent_experiments AS earlier_experiments
    FROM coming
    LEFT JOIN number_experiments AS experiments ON experiments.number = coming.number AND created < report_time
    GROUP BY account_id, due_date
    UNION ALL BY NAME
    FROM usage_before_renewal WHERE close_date < TIMESTAMP '2025-06-30 12:00:00'
), rated AS (
    SELECT
        *,
        if(earlier_experiments > 9, 'heavy', if(earlier_experiments > 0, 'light', 'idle')) AS earlier_usage,
        if(recent_experiments > 9, 'heavy', if(recent_experiments > 0, 'light', 'idle')) AS recent_usage,
        avg(renewed::INTEGER) OVER (PARTITION BY earlier_usage, recent_usage) AS renewal_rate
    FROM renewals
)
SELECT
    account_id,
    owner_id,
    due_date,
    monthly_recurring_revenue AS mrr,
    earlier_usage,
    recent_usage,
    renewal_rate,
    greatest(mrr, 0) * (1 - renewal_rate) AS mrr_at_risk
FROM rated
JOIN numbered_accounts USING (account_id)
WHERE due_date IS NOT NULL
