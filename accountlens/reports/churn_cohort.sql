-- The churned accounts of the territory.
-- uses: emea_cohort
SELECT * FROM emea_cohort WHERE status = 'churn'
