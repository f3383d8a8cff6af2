-- The payment_id of an inserted payment is free, and shown as null.
WITH offered AS (
    SELECT payroll_month, reference_month, municipality_id, person_id, amount
    FROM $checked_staging WHERE valid AND person_id IS NOT NULL
)
SELECT *, false AS from_extract
FROM payments ANTI JOIN offered USING (person_id, payroll_month, reference_month)
UNION ALL BY NAME SELECT *, true AS from_extract FROM offered
