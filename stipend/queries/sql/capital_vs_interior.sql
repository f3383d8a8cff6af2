SELECT if(municipality_name = 'BELO HORIZONTE', 'capital', 'interior') AS location,
       sum(amount)::DECIMAL(20, 2) AS total_amount, count(DISTINCT person_id) AS persons
FROM $year_payments WHERE state = 'MG' GROUP BY 1
