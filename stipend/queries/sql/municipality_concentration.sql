WITH places AS (
    SELECT municipality_id, state, sum(amount)::DECIMAL(20, 2) AS total_amount,
           (sum(amount) * 100)::DOUBLE / (count(*) * 100) AS avg_amount,
           nullif(sum(sum(amount) * 100) OVER (PARTITION BY state), 0) AS state_cents
    FROM $year_payments GROUP BY 1, 2
)
SELECT * EXCLUDE (state_cents), rank() OVER by_total AS total_rank,
       rank() OVER (PARTITION BY state ORDER BY avg_amount DESC) AS avg_rank,
       (total_amount * 10000)::DOUBLE / state_cents AS pct_of_state,
       (sum(total_amount * 10000) OVER by_total)::DOUBLE / state_cents AS cumulative_pct
FROM places WINDOW by_total AS (PARTITION BY state ORDER BY total_amount DESC)
