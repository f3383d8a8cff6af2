SELECT person_id, date_trunc('month', reference_month)::DATE AS month, count(*) AS payments,
       sum(amount)::DECIMAL(20, 2) AS total_amount,
       count(DISTINCT municipality_id) AS municipalities, count(DISTINCT payroll_month) AS payrolls,
       count(*) - count(DISTINCT (payroll_month, reference_month, municipality_id, amount))
           AS extra_copies
FROM payments GROUP BY 1, 2 HAVING count(*) > 1
