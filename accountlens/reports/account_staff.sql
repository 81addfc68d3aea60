-- Each success manager of an account beside its owner.
-- uses: numbered_accounts, success_managers
SELECT
    account_id,
    user_id AS manager_id,
    managers.user_name AS manager_name,
    owner_id,
    owner_name,
    CASE
        WHEN managers.user_role_id IN ('R0', 'R1', 'R2', 'R3') THEN 'manager'
        WHEN owner_role IN ('R0', 'R1', 'R2', 'R3') THEN 'owner'
    END AS in_territory_by
FROM success_managers
JOIN numbered_accounts USING (account_id)
LEFT JOIN cust_sf_user AS managers USING (user_id)
LEFT JOIN cust_sf_user AS owners(owner_id, owner_name, owner_role) USING (owner_id)
