-- Without payment_id, whose values are free.
WITH loaded AS (FROM $checked_staging WHERE valid), places AS (
    SELECT DISTINCT ON (municipality_id) municipality_id, municipality_name, state
    FROM loaded GROUP BY 1, 2, 3 ORDER BY municipality_id, state, count(*) DESC, municipality_name
), people AS (
    SELECT DISTINCT ON (person_id) person_id, person_name, tax_id
    FROM loaded ORDER BY person_id, person_name, tax_id NULLS LAST
)
SELECT payroll_month, reference_month, places.*, people.*, amount
FROM loaded JOIN people ON people.person_id = loaded.person_id
RIGHT JOIN places ON places.municipality_id = loaded.municipality_id
