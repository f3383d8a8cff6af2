-- Expects `cities` (city, state, month, persons). Rounding is done in integers, so it is exact.
WITH states AS (
    SELECT state, strftime(reference_month, '%Y-%m') AS month,
           count(DISTINCT (municipality_id, person_id)) AS heads,
           count(DISTINCT municipality_id) AS places
    FROM $year_payments GROUP BY 1, 2
), steps AS (
    SELECT *, lag(persons, 1, persons) OVER w AS earlier,
           heads * lag(places, 1, places) OVER w AS mean_now,
           places * lag(heads, 1, heads) OVER w AS mean_before
    FROM cities JOIN states USING (state, month) WINDOW w AS (PARTITION BY city ORDER BY month)
)
SELECT city, month, persons AS city_persons,
       (2 * heads + places) // (2 * places) AS state_avg_persons,
       (0.01 * sign(persons - earlier)
            * ((20000 * abs(persons - earlier) + earlier) // (2 * earlier)))::DECIMAL(18, 2)
           AS city_change_pct,
       (0.01 * sign(mean_now - mean_before)
            * ((20000 * abs(mean_now - mean_before) + mean_before) // (2 * mean_before))
       )::DECIMAL(18, 2) AS state_avg_change_pct
FROM steps
