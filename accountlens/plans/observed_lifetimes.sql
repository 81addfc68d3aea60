-- How many days each account had been a customer by the report time, and whether it had churned.
-- uses: lifetimes
SELECT
    account_id,
    date_sub('day', start_date, least(end_date, TIMESTAMP '2025-06-30 12:00:00')) AS days,
    (end_date <= TIMESTAMP '2025-06-30 12:00:00') IS TRUE AS churned
FROM lifetimes
WHERE start_date <= TIMESTAMP '2025-06-30 12:00:00'
