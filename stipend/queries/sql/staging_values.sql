-- Each staging row with its five converted values and, per column, the rule it breaks or null.
WITH forms AS (
    SELECT *, coalesce(person_id <> '', false) AS has_person,
           regexp_full_match(municipality_id, ' *[+-]?[0-9]+ *') AS place_is_number,
           regexp_full_match(person_id, ' *[+-]?[0-9]+ *') AS person_is_number,
           regexp_full_match(amount, ' *[+-]?[0-9]+([.,][0-9]+)? *') AS amount_is_number,
           try_cast(regexp_extract(payroll_month, '^ *([0-9]{4}(-[0-9]{1,2}){2}) *\z', 1) AS DATE)
               AS payroll_day,
           try_cast(regexp_extract(reference_month, '^ *([0-9]{4}(-[0-9]{1,2}){2}) *\z', 1) AS DATE)
               AS reference_day
    FROM staging_payments
), converted AS (
    SELECT *, if(year(payroll_day) > 0, payroll_day, NULL) AS payroll_value,
           if(year(reference_day) > 0, reference_day, NULL) AS reference_value,
           if(place_is_number, try_cast(municipality_id AS BIGINT), NULL) AS place_value,
           if(person_is_number, try_cast(person_id AS BIGINT), NULL) AS person_value,
           if(amount_is_number, try_cast(replace(amount, ',', '.') AS DECIMAL(30, 2)), NULL)
               AS wide_amount,
           try_cast(wide_amount AS DECIMAL(10, 2)) AS amount_value
    FROM forms
)
SELECT *, list_filter([
    {name: 'municipality_id', rule: CASE WHEN municipality_id IS NULL THEN 'not_null'
        WHEN NOT place_is_number THEN 'format' WHEN place_value IS NULL THEN 'range' END},
    {name: 'municipality_name', rule: CASE WHEN municipality_name IS NULL THEN 'not_null'
        WHEN length(municipality_name) > 100 THEN 'length' END},
    {name: 'state', rule: CASE WHEN state IS NULL THEN 'not_null'
        WHEN length(state) > 2 THEN 'length' END}
] || if(has_person, [
    {name: 'payroll_month', rule: CASE WHEN payroll_month IS NULL THEN 'not_null'
        WHEN payroll_value IS NULL THEN 'format' END},
    {name: 'reference_month', rule: CASE WHEN reference_month IS NULL THEN 'not_null'
        WHEN reference_value IS NULL THEN 'format' END},
    {name: 'person_id', rule: CASE WHEN NOT person_is_number THEN 'format'
        WHEN person_value IS NULL THEN 'range' END},
    {name: 'person_name', rule: CASE WHEN person_name IS NULL THEN 'not_null'
        WHEN length(person_name) > 150 THEN 'length' END},
    {name: 'tax_id', rule: CASE WHEN length(tax_id) > 14 THEN 'length' END},
    {name: 'amount', rule: CASE WHEN amount IS NULL THEN 'not_null'
        WHEN NOT amount_is_number THEN 'format' WHEN amount_value IS NULL THEN 'range' END}
], []), lambda finding: finding.rule IS NOT NULL) AS broken
FROM converted
