WITH flat AS (
    SELECT date_trunc('month', payroll_month)::DATE AS month,
           [payroll_month::TEXT, reference_month::TEXT, state, municipality_id::TEXT,
            municipality_name, coalesce(tax_id, ''), person_id::TEXT, person_name,
            replace(amount::TEXT, '.', ',')] AS fields
    FROM payments JOIN persons USING (person_id) JOIN municipalities USING (municipality_id)
)
SELECT month, regexp_replace(
    array_to_string(['"' || replace(field, '"', '""') || '"' FOR field IN fields], ';'),
    '[\r\n]', ' ', 'g') AS line_text
FROM flat
