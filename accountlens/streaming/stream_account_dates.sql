-- The dates once every opportunity has arrived.
-- uses: account_dates
SELECT * FROM account_dates
