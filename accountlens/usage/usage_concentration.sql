-- All account numbers ranked by experiments, with the cumulative share.
-- uses: number_experiments
SELECT
    number AS account_number,
    count(*) AS experiments,
    row_number() OVER ranking AS position,
    (sum(count(*)) OVER ranking)::BIGINT AS cumulative_experiments,
    sum(count(*)) OVER ranking / sum(count(*)) OVER () AS cumulative_share
FROM number_experiments
GROUP BY number
WINDOW ranking AS (ORDER BY count(*) DESC, number)
