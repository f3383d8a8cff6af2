SELECT date_trunc('month', payroll_month)::DATE AS delivery_month, count(*) AS total_rows,
       count(*) FILTER (NOT valid) AS invalid_rows, bool_and(valid) AS accepted,
       if(accepted, count(person_id), 0) AS payments,
       if(accepted, sum(if(person_id IS NULL, 0, amount)), 0)::DECIMAL(20, 2) AS total_amount
FROM $checked_staging GROUP BY 1
