SELECT person_id, municipality_id, person_name, count(*) AS payments,
       sum(amount)::DECIMAL(20, 2) AS total_amount,
       sum(if(year(reference_month) = 2024, amount, 0))::DECIMAL(20, 2) AS in_year_amount,
       sum(if(retroactive, amount, 0))::DECIMAL(20, 2) AS retroactive_amount,
       string_agg(DISTINCT label, ',' ORDER BY label) FILTER (retroactive) AS retroactive_months
FROM (SELECT *, strftime(reference_month, '%m-%Y') AS label,
             year(reference_month) = 2023 AND year(payroll_month) = 2024 AS retroactive
      FROM payments)
JOIN persons USING (person_id) JOIN municipalities USING (municipality_id) GROUP BY 1, 2, 3
