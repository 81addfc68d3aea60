-- The entry that holds for each account and month, with negative amounts as 0.
SELECT account_id, date_trunc('month', revenue_month)::DATE AS month,
    greatest(amount, 0)::DECIMAL(18, 2) AS mrr, entry_id
FROM cust_sf_account_mrr
WHERE account_id IS NOT NULL AND revenue_month IS NOT NULL AND amount IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id, month ORDER BY recorded_at DESC, entry_id DESC) = 1
