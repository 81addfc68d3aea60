-- Each active account's cohort row as one record.
-- uses: active_cohort
SELECT account_id, struct_pack(*COLUMNS(*)) AS account_number FROM active_cohort
