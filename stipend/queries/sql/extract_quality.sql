SELECT date_trunc('month', payroll_value)::DATE AS delivery_month, finding.name AS column_name,
       finding.rule AS rule, count(*) AS violations,
       min(CASE finding.name
           WHEN 'payroll_month' THEN payroll_month WHEN 'reference_month' THEN reference_month
           WHEN 'state' THEN state WHEN 'municipality_id' THEN municipality_id
           WHEN 'municipality_name' THEN municipality_name WHEN 'tax_id' THEN tax_id
           WHEN 'person_id' THEN person_id WHEN 'person_name' THEN person_name
           ELSE amount END) AS example
FROM (SELECT *, unnest(broken) AS finding FROM $staging_values) GROUP BY 1, 2, 3
