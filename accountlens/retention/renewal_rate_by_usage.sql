-- The share of renewals that were won, by usage tier in the two periods before them.
-- uses: usage_before_renewal
SELECT
    CASE WHEN earlier_experiments > 9 THEN 'heavy' WHEN earlier_experiments > 0 THEN 'light' ELSE 'idle' END
        AS earlier_usage,
    CASE WHEN recent_experiments > 9 THEN 'heavy' WHEN recent_experiments > 0 THEN 'light' ELSE 'idle' END
        AS recent_usage,
    count(*) AS renewals,
    count(*) FILTER (renewed) AS won,
    won / renewals AS renewal_rate
FROM usage_before_renewal
GROUP BY earlier_usage, recent_usage
