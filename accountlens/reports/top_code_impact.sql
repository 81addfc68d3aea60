-- How many accounts each limit of the churn report cuts off, and how much lies above it.
-- uses: churn_features
WITH features AS (
    SELECT status, COLUMNS('^mrr$|^number_of_web_projects$|^average_|_[1-6]$')::DOUBLE
    FROM (SELECT DISTINCT * FROM churn_features)
), limited AS (
    SELECT *, CASE WHEN feature = 'mrr' THEN 10000 WHEN feature LIKE 'average%' THEN 40 ELSE 20 END AS top_code_limit
    FROM (UNPIVOT features ON COLUMNS(* EXCLUDE (status)) INTO NAME feature VALUE amount)
)
SELECT
    feature,
    status,
    top_code_limit,
    count(*) AS accounts,
    count(*) FILTER (amount > top_code_limit) AS top_coded_accounts,
    max(amount) AS largest,
    avg(amount) AS true_mean,
    avg(CASE WHEN amount <= top_code_limit THEN amount WHEN feature = 'mrr' THEN 11000 ELSE top_code_limit + 1 END)
        AS limited_mean
FROM limited
GROUP BY feature, status, top_code_limit
