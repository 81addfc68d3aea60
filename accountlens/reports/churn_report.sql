-- The features, top-coded, with revenue as text and two metrics switched off.
-- uses: churn_features
SELECT * REPLACE (
    CASE
        WHEN mrr > 10000 THEN '11000'
        WHEN mrr < -999999 THEN '-######'
        ELSE printf('%7d', mrr::BIGINT)
    END AS mrr,
    least(number_of_web_projects, 21) AS number_of_web_projects,
    1 AS number_of_active_web_projects,
    1 AS usage_cumulative,
    least(average_number_of_experiments_per_month, 41) AS average_number_of_experiments_per_month,
    least(number_of_active_experiments_1, 21) AS number_of_active_experiments_1,
    least(number_of_active_experiments_2, 21) AS number_of_active_experiments_2,
    least(number_of_active_experiments_3, 21) AS number_of_active_experiments_3,
    least(number_of_active_experiments_4, 21) AS number_of_active_experiments_4,
    least(number_of_active_experiments_5, 21) AS number_of_active_experiments_5,
    least(number_of_active_experiments_6, 21) AS number_of_active_experiments_6
)
FROM churn_features
