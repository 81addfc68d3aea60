-- Accounts and revenue left after each cohort rule in turn.
-- uses: numbered_accounts, cohort_rule_flags
WITH reached AS (
    SELECT monthly_recurring_revenue AS revenue, CASE
        WHEN NOT type_ok THEN 0
        WHEN NOT plan_code_ok THEN 1
        WHEN NOT (billed_active OR flagged_subscriber OR billed_churned) THEN 2
        WHEN NOT (emea_team OR emea_owner) THEN 3
        ELSE 4
    END AS last_step
    FROM numbered_accounts
    JOIN cohort_rule_flags USING (account_id)
)
SELECT step, rule, count(last_step) AS accounts, coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS mrr
FROM (
    VALUES (0, 'all_accounts'), (1, 'customer_type'), (2, 'plan_code'), (3, 'billing'), (4, 'territory')
) AS steps(step, rule)
LEFT JOIN reached ON last_step >= step
GROUP BY step, rule
