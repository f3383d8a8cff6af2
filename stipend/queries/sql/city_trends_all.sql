WITH cities AS (
    SELECT municipality_id AS city, state, strftime(reference_month, '%Y-%m') AS month,
           count(DISTINCT person_id) AS persons
    FROM $year_payments GROUP BY ALL
)
SELECT city AS municipality_id, * EXCLUDE (city) FROM $trend_against_state
