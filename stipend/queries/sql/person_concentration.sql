WITH totals AS (
    SELECT state, (sum(amount) * 100)::HUGEINT AS cents FROM $year_payments
    GROUP BY person_id, ROLLUP (state) HAVING sum(amount) > 0
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY state ORDER BY cents) AS i,
           count(*) OVER (PARTITION BY state) AS n
    FROM totals
)
SELECT state, n AS persons, median(cents::DOUBLE) / 100 AS median_total,
       (100 * sum(cents) FILTER (i > n - (n + 9) // 10))::DOUBLE / sum(cents) AS top_tenth_pct,
       sum((2 * i - n - 1) * cents)::DOUBLE / (n * sum(cents)) AS gini
FROM ranked GROUP BY state, n
