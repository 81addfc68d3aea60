-- Kaplan-Meier survival by region.
-- uses: observed_lifetimes, numbered_accounts
WITH observed AS (
    SELECT region, days, churned FROM observed_lifetimes JOIN numbered_accounts USING (account_id)
), steps AS (
    SELECT
        region,
        days,
        (SELECT count(*) FROM observed WHERE region IS NOT DISTINCT FROM lost.region AND days >= lost.days) AS at_risk,
        count(*) AS churned
    FROM observed AS lost
    WHERE lost.churned
    GROUP BY region, days
)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY region ORDER BY days) AS survival FROM steps
