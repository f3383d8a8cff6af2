SELECT state, payroll AS payroll_month, delay_months, count(*) AS payments,
       count(DISTINCT person_id) AS persons, sum(amount)::DECIMAL(20, 2) AS total_amount,
       (100 * count(*))::DOUBLE / sum(count(*)) OVER (PARTITION BY state, payroll)
           AS pct_of_payments
FROM (SELECT *, date_trunc('month', payroll_month)::DATE AS payroll,
             date_diff('month', reference_month, payroll_month)::INT AS delay_months
      FROM payments)
JOIN municipalities USING (municipality_id) GROUP BY state, payroll, delay_months
