-- Web projects that are listed under more than one account number.
-- uses: listings, number_experiments
SELECT
    project_id,
    count(DISTINCT number) AS account_numbers,
    min(number) AS first_number,
    max(number) AS last_number,
    count(DISTINCT experiment_id) AS experiments,
    count(experiment_id) - experiments AS overcounted_experiments
FROM listings
LEFT JOIN number_experiments USING (number, project_id)
GROUP BY project_id
HAVING account_numbers > 1
