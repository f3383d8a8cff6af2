WITH paid AS (
    SELECT municipality_id, count(DISTINCT month(reference_month)) AS months
    FROM $year_payments GROUP BY municipality_id, person_id
), shares AS (
    SELECT municipality_id, state, count(months) AS total_persons,
           count(*) FILTER (months = 6) AS continuous_persons,
           (0.01 * ((20000 * continuous_persons + total_persons) // nullif(2 * total_persons, 0))
           )::DECIMAL(5, 2) AS continuous_pct
    FROM municipalities LEFT JOIN paid USING (municipality_id) GROUP BY 1, 2
)
SELECT *, if(total_persons = 0, NULL,
             rank() OVER (PARTITION BY state ORDER BY continuous_pct DESC NULLS LAST)) AS state_rank
FROM shares
