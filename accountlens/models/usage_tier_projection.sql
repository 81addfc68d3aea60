-- A Markov chain over usage tiers, run 24 months ahead.
-- uses: monthly_counts
WITH RECURSIVE calendar AS (
    SELECT number, unnest(generate_series(min(month), DATE '2025-06-01', INTERVAL 1 MONTH))::DATE AS month
    FROM monthly_counts
    GROUP BY number
), history AS (
    SELECT number, month, if(experiments IS NULL, 'idle', if(experiments > 3, 'heavy', 'light')) AS tier
    FROM calendar
    LEFT JOIN monthly_counts USING (number, month)
), chances AS (
    SELECT tier, next_tier, count(*) / sum(count(*)) OVER (PARTITION BY tier) AS chance
    FROM (SELECT tier, lead(tier) OVER (PARTITION BY number ORDER BY month) AS next_tier FROM history)
    WHERE next_tier IS NOT NULL
    GROUP BY tier, next_tier
), projection(months_ahead, tier, members) AS (
    SELECT 0, tier, count(*)::DOUBLE FROM history WHERE month = DATE '2025-06-01' GROUP BY tier
    UNION ALL
    SELECT months_ahead + 1, coalesce(next_tier, tier), sum(members * coalesce(chance, 1))
    FROM projection
    LEFT JOIN chances USING (tier)
    WHERE months_ahead < 24
    GROUP BY ALL
), grid AS (
    SELECT months_ahead::INTEGER AS months_ahead, unnest(['idle', 'light', 'heavy']) AS tier
    FROM range(25) AS horizon(months_ahead)
)
SELECT months_ahead, tier, coalesce(members, 0) AS expected_accounts
FROM grid
LEFT JOIN projection USING (months_ahead, tier)
