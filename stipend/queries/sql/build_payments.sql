SELECT * FROM (SELECT payroll_month, reference_month, municipality_id, person_id, amount
               FROM $checked_staging)
WHERE COLUMNS(*) IS NOT NULL
