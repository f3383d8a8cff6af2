WITH in_city AS (
    SELECT *, strftime(reference_month, '%m-%Y') AS label,
           year(reference_month) = 2023 AND year(payroll_month) = 2024 AS is_retroactive
    FROM payments WHERE municipality_id = 5403
)
SELECT person_name, amount, year(reference_month) = 2024 AS in_year, label AS reference_label,
       is_retroactive, if(is_retroactive, label, NULL) AS retroactive_label
FROM in_city JOIN persons USING (person_id) JOIN municipalities USING (municipality_id)
WHERE person_id = (SELECT min(person_id) FROM in_city WHERE is_retroactive)
ORDER BY reference_month, payment_id
