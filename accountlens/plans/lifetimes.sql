-- Accounts whose dates make sense.
-- uses: account_dates
SELECT account_id, start_date, end_date
FROM account_dates
WHERE start_date IS NOT NULL AND (NOT lost OR end_date >= start_date)
