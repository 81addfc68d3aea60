-- Opportunities that end a contract.
SELECT account_id, close_date AS lost_at, lost_reason
FROM cust_sf_opportunity
WHERE account_id IS NOT NULL AND CASE stage_name
    WHEN 'Cancelled' THEN true
    WHEN 'Closed Lost' THEN
        contains(opportunity_type, 'enewal') AND lost_reason <> 'Duplicate' AND churn_category <> 'Gap churn'
END
