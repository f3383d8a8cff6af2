WITH spent AS (
    SELECT municipality_id, sum(amount)::DECIMAL(20, 2) AS total_amount,
           count(DISTINCT person_id) AS persons
    FROM payments GROUP BY 1
)
SELECT municipality_name, state, total_amount, persons
FROM spent JOIN municipalities USING (municipality_id)
WHERE total_amount > 50000000 ORDER BY total_amount DESC, municipality_id
