-- Opportunities that start a contract.
SELECT account_id, subscription_start_date AS won_at
FROM cust_sf_opportunity
WHERE account_id IS NOT NULL
    AND stage_name = 'Closed Won'
    AND (opportunity_type = 'New' OR bookings_type = 'Vertical Expansion')
