-- The converted staging rows, and whether each is valid.
SELECT payroll_value AS payroll_month, reference_value AS reference_month, state,
       place_value AS municipality_id, municipality_name, tax_id, person_value AS person_id,
       person_name, amount_value AS amount, len(broken) = 0 AS valid
FROM $staging_values
