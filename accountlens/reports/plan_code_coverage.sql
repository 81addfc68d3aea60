-- External customers per plan code, with the first pattern that lets the code in.
-- uses: numbered_accounts, cohort_rule_flags
SELECT
    recurly_plan_code AS plan_code,
    bool_and(plan_code_ok) AS covered,
    [each FOR each IN ['null', '%\_d%_m%', '%nterprise%', '%latinum%'] IF plan_code LIKE each ESCAPE '\'][1] AS pattern,
    count(*) AS accounts,
    coalesce(sum(monthly_recurring_revenue), 0)::DECIMAL(28, 2) AS mrr
FROM numbered_accounts
JOIN cohort_rule_flags USING (account_id)
WHERE type_ok
GROUP BY plan_code
