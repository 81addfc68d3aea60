-- Opportunities and their accounts by stage and by what the reports make of them.
WITH judged AS (
    SELECT stage_name, account_id, CASE
        WHEN stage_name = 'Closed Won' AND (opportunity_type = 'New' OR bookings_type = 'Vertical Expansion')
            THEN if(subscription_start_date IS NULL, 'undated_win', 'win')
        WHEN stage_name = 'Cancelled' THEN if(close_date IS NULL, 'undated_loss', 'loss')
        WHEN (stage_name = 'Closed Lost' AND contains(opportunity_type, 'enewal')) IS NOT TRUE THEN 'ignored'
        WHEN lost_reason IS NULL OR churn_category IS NULL THEN 'unexplained_lost_renewal'
        WHEN lost_reason = 'Duplicate' OR churn_category = 'Gap churn' THEN 'excused_lost_renewal'
        ELSE if(close_date IS NULL, 'undated_loss', 'loss')
    END AS verdict
    FROM cust_sf_opportunity
)
SELECT stage_name, verdict, count(*) AS opportunities, count(DISTINCT account_id) AS accounts
FROM judged
GROUP BY stage_name, verdict
