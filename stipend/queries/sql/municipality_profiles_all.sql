SELECT municipality_id, year(reference_month)::INT AS year, municipality_name, state,
       sum(amount)::DECIMAL(20, 2) AS total_amount, count(DISTINCT person_id) AS persons,
       (sum(amount) * 100)::DOUBLE / (count(*) * 100) AS avg_amount,
       min(reference_month) AS first_month, max(reference_month) AS last_month
FROM payments JOIN municipalities USING (municipality_id) GROUP BY ALL
