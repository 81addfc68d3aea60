-- Every account's projects and experiments, each counted once.
-- uses: account_usage
SELECT
    account_id,
    projects AS web_projects,
    experiments,
    running AS running_experiments,
    conditional AS conditional_experiments,
    manual AS manual_experiments,
    multivariate AS multivariate_experiments,
    multipage AS multipage_experiments,
    first_created,
    last_created
FROM account_usage
