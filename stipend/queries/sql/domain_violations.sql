SELECT payroll_month, reference_month, state, municipality_id, municipality_name, tax_id, person_id,
       person_name, amount, finding.name AS column_name, finding.rule AS rule
FROM (SELECT *, unnest(broken) AS finding FROM $staging_values)
