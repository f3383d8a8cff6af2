WITH means AS (
    SELECT municipality_name, state, (sum(amount) * 100)::DOUBLE / (count(*) * 100) AS avg_amount
    FROM $year_payments GROUP BY 1, 2
), candidates AS (
    SELECT 'national' AS category, * FROM means
    UNION ALL
    SELECT 'focus', * FROM means WHERE state IN ('BA', 'PI', 'MA', 'PA', 'SE')
)
SELECT category, rank() OVER (PARTITION BY category ORDER BY avg_amount DESC) AS ranking,
       municipality_name, state, avg_amount
FROM candidates
QUALIFY row_number() OVER (PARTITION BY category
                           ORDER BY avg_amount DESC, state, municipality_name) <= 10
ORDER BY ranking, category, state, municipality_name
