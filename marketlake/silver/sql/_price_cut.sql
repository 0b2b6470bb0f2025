WITH sorted AS (
    SELECT
        list(price ORDER BY price) AS prices,
        99 * (count(*) - 1) // 100 + 1 AS below,
        99 * (count(*) - 1) % 100 AS hundredths
    FROM exact_lines
    WHERE price IS NOT NULL
)
SELECT prices[below] + coalesce(prices[below + 1] - prices[below], 0) * hundredths::INT * 0.01 AS cut FROM sorted
