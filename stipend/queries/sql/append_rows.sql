-- Without payment_id, whose values are free.
WITH faults AS (
    SELECT *, CASE WHEN person_id IS NULL OR person_name IS NULL THEN 'missing_value'
                   WHEN length(person_name) > 150 OR length(tax_id) > 14 THEN 'too_long'
                   WHEN person_id IN (SELECT person_id FROM persons) THEN 'duplicate_key'
              END AS fault
    FROM new_persons
)
SELECT 'payments' AS target, outcome, * EXCLUDE (outcome, entered_at) FROM $screened_payments
UNION ALL BY NAME
SELECT 'persons' AS target, person_id,
       coalesce(fault, if(row_number() OVER (PARTITION BY person_id, fault) = 1,
                          'inserted', 'duplicate_key')) AS outcome
FROM faults
