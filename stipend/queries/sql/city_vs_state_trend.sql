WITH cities AS (
    SELECT municipality_name AS city, state, strftime(reference_month, '%Y-%m') AS month,
           count(DISTINCT person_id) AS persons
    FROM $year_payments GROUP BY ALL HAVING state = 'MG'
)
SELECT * EXCLUDE (city) FROM $trend_against_state WHERE city = 'UBERLANDIA' ORDER BY month
