-- Each account's customer success managers.
SELECT DISTINCT account_id, user_id
FROM cust_sf_account_team_member
WHERE team_member_role = 'Customer Success Manager'
