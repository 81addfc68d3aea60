-- Each CRM account once, with the number under which the product knows it.
SELECT DISTINCT *, coalesce(account_number, recurly_account_code) AS number
FROM cust_sf_account
